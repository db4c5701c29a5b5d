with kept as materialized (select upload_id, fact_date, id_store, brand from {{applied_rows}} where is_last),
sold as (
    select coalesce(product_code, '') as code, sum(qty) as qty, sum(revenue) as revenue
    from {{clean_sales_lines}} join kept using (upload_id, id_store, brand)
    where fact_date = sale_date and sale_date between date '2026-05-01' and date '2026-05-31'
    group by code
), stocked as (
    select code, sum(volume) as volume, count(*) filter (new_units > 0) as stores
    from (
        select coalesce(product_code, '') as code, sum(new_stock) as new_units,
            sum(new_stock + error_new_units + demo_units) as volume
        from {{clean_stock_lines}} join kept using (upload_id, id_store, brand)
        where fact_date = date '2026-05-31'
        group by code, id_store
    )
    group by code
)
select code as product_code, coalesce(qty, 0)::bigint as mtd_qty, coalesce(revenue, 0) as mtd_rev,
    coalesce(volume, 0)::bigint as stock_volume, coalesce(stores, 0) as stocked_stores,
    if(mtd_qty = 0, 0, stock_volume / (mtd_qty / 31)) + 0.0 as stock_day
from sold full join stocked using (code)
