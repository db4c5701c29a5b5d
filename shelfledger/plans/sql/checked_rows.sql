-- The prepared rows of both feeds, with the storage limits that each breaks.
select *,
    row_number() over (partition by upload_id, id_store order by fact_date desc, brand desc) = 1 as names_store,
    length(brand) > 100 and row_number() over (partition by upload_id, brand) = 1 as brand_length,
    names_store and length(store_name) > 255 as store_name_length,
    greatest(day_qty, new_stock, error_new_units, demo_units, stock_volume) > 2147483647
        or least(day_qty, new_stock, error_new_units, demo_units, stock_volume) < -2147483648 as quantity_range,
    coalesce(abs(day_revenue) >= 10000000000000000, false) as revenue_range
from (
    select * rename (sale_date as fact_date) from {{prepare_sales}}
    union all by name
    select * rename (stock_date as fact_date) from {{prepare_stock}}
)
