with stock as {{pair_stock}},
spells as (
    select store_id, brand_id, min(stock_date) as first_date, max(stock_date) as last_date, count(*) as snapshots
    from (
        select *, row_number() over (partition by store_id, brand_id order by stock_date)
            - row_number() over (partition by store_id, brand_id, new_stock > 0 order by stock_date) as run
        from stock
    )
    where new_stock <= 0
    group by store_id, brand_id, run
)
select *,
    (
        select min(stock_date) from stock
        where stock.store_id = spells.store_id and stock.brand_id = spells.brand_id and stock_date > last_date
    ) as restocked_date,
    (
        select coalesce(sum(qty), 0)::bigint from {{pair_sales}} sales
        where sales.store_id = spells.store_id and sales.brand_id = spells.brand_id
            and sale_date between first_date - 28 and first_date - 1
    ) as prior_qty
from spells
