with figures as (
    select id_store, store_name, brand,
        coalesce(sum(qty) filter (sale_date = date '2026-03-30'), 0)::bigint as day_qty,
        coalesce(sum(revenue) filter (sale_date = date '2026-03-30'), 0) as day_rev,
        coalesce(sum(qty) filter (month(sale_date) = 3), 0)::bigint as mtd_qty,
        coalesce(sum(revenue) filter (month(sale_date) = 3), 0) as mtd_rev,
        coalesce(sum(qty) filter (month(sale_date) = 2), 0)::bigint as sp_qty,
        coalesce(sum(revenue) filter (month(sale_date) = 2), 0) as sp_rev,
        coalesce(sum(stock_volume), 0)::bigint as stock_volume
    from (
        select * from {{named_sales}} where sale_date between date '2026-02-01' and date '2026-03-30'
        union all by name
        select * from {{named_stock}} where stock_date = date '2026-03-29'
    )
    group by id_store, store_name, brand
    having max(coalesce(stock_date, sale_date)) >= date '2026-03-01'
)
select *, if(mtd_qty = 0, 0, stock_volume / (mtd_qty / 30)) + 0.0 as stock_day,
    if(sp_rev = 0, 0, (mtd_rev - sp_rev)::double / sp_rev::double) + 0.0 as growth_rate,
    (row_number() over (partition by id_store order by mtd_rev desc, brand))::int as position
from figures
