with last_sales as (
    select id_store, brand, max(sale_date) as last_sale_date
    from {{named_sales}}
    where qty > 0 and sale_date <= date '2026-03-29'
    group by id_store, brand
)
select id_store, store_name, brand, new_stock::bigint as new_stock, last_sale_date,
    (stock_date - last_sale_date)::int as idle_days,
    (select count(*) from last_sales other where other.brand = stock.brand and other.last_sale_date >= date '2026-02-28')
        as selling_stores
from {{named_stock}} stock left join last_sales using (id_store, brand)
where stock_date = date '2026-03-29' and new_stock > 0 and coalesce(last_sale_date < date '2026-02-28', true)
