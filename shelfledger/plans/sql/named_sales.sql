-- The stored sales facts that match both dimensions, with null measures as 0 in `qty` and `revenue`.
select fact.*, id_store, store_name, brand, coalesce(day_qty, 0)::bigint as qty, coalesce(day_revenue, 0) as revenue
from fact_sales fact
join dim_store on dim_store.id = store_id
join dim_brand on dim_brand.id = brand_id
