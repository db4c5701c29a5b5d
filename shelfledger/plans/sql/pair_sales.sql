-- The sales facts with both ids, null measures as 0.
select store_id, brand_id, sale_date, coalesce(day_qty, 0)::bigint as qty, coalesce(day_revenue, 0) as revenue
from fact_sales
where store_id is not null and brand_id is not null
