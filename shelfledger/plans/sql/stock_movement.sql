with steps as (
    select store_id, brand_id, lag(stock_date) over by_date as from_date, stock_date as to_date,
        lag(stock_volume) over by_date as opening, stock_volume as closing
    from {{pair_stock}}
    window by_date as (partition by store_id, brand_id order by stock_date)
    qualify from_date is not null
)
select *, closing - opening + sold as implied_receipts
from (
    select steps.*, coalesce(sum(qty), 0)::bigint as sold
    from steps
    left join {{pair_sales}} sales
        on sales.store_id = steps.store_id and sales.brand_id = steps.brand_id and sale_date > from_date and sale_date <= to_date
    group by all
)
