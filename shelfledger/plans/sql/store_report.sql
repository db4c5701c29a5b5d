with sums as (
    select id_store, if(grouping(id_store) = 1, 'GRAND TOTAL', min(store_name)) as store_name, brand,
        sum(revenue) filter (day(sale_date) = 30) as day_rev, sum(revenue) as mtd_rev
    from {{named_sales}}
    where sale_date between date '2026-03-01' and date '2026-03-30'
    group by cube (id_store, brand)
    having count(*) > 0
), stores as (
    select id_store, store_name,
        (row_number() over (order by id_store is null, mtd_rev desc, store_name, id_store))::int as store_position
    from sums
    where brand is null
), brands as (
    select brand, (row_number() over (order by brand is null, mtd_rev desc, brand))::int as brand_position
    from sums
    where id_store is null
), grid as (
    select *, unnest((select list(brands) from brands), recursive := true) from stores
)
select store_position, brand_position, grid.id_store, grid.store_name, grid.brand,
    coalesce(day_rev, 0) as day_rev, coalesce(mtd_rev, 0) as mtd_rev
from grid
left join sums on sums.id_store is not distinct from grid.id_store and sums.brand is not distinct from grid.brand
