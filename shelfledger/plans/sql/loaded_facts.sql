-- All rows of both facts after a load, those that match no store or no brand included.
select upload_type, fact_date, brand, day_qty, day_revenue, new_stock, error_new_units, demo_units, stock_volume
from (
    select * from {{fact_versions}} where is_final
    union all by name
    select fact.*, brand
    from (
        select 'sales' as upload_type, * rename (sale_date as fact_date) from fact_sales anti join {{named_sales}} using (id)
        union all by name
        select 'stock' as upload_type, * rename (stock_date as fact_date) from fact_stock anti join {{named_stock}} using (id)
    ) fact
    left join dim_brand on dim_brand.id = brand_id
)
