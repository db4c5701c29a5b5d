with pairs as (
    select store_id, brand_id, greatest(sum(new_stock), 0) as held, greatest(sum(qty), 0) as sold
    from (
        select * from {{pair_sales}} where sale_date between date '2026-03-01' and date '2026-03-30'
        union all by name
        select * from {{pair_stock}} where stock_date = date '2026-03-29'
    )
    group by store_id, brand_id
), givers as (
    select *, held - sold as size, sum(size) over (partition by brand_id order by size desc, store_id) as reach
    from pairs
    where size > 0
), receivers as (
    select *, (14 * sold + 29) // 30 - held as size, sum(size) over (partition by brand_id order by size desc, store_id) as reach
    from pairs
    where size > 0
)
select brand_id, givers.store_id as from_store_id, receivers.store_id as to_store_id,
    (least(givers.reach, receivers.reach) - greatest(givers.reach - givers.size, receivers.reach - receivers.size))::bigint
        as units
from givers join receivers using (brand_id)
where units > 0
