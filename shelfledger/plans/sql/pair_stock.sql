-- The stock facts with both ids, null measures as 0.
select store_id, brand_id, stock_date, coalesce(columns('new_stock|error_new_units|demo_units|stock_volume'), 0)::bigint
from fact_stock
where store_id is not null and brand_id is not null
