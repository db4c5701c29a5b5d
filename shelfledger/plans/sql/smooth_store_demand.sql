select store_id, brand_id, count(*) + 1 as selling_days,
    list_reduce(list(qty::double order by sale_date), lambda level, next: 0.9 * level + 0.1 * next) as demand_size,
    list_reduce(list(gap::double order by sale_date), lambda level, next: 0.9 * level + 0.1 * next) as demand_gap,
    demand_size / demand_gap as daily_rate, max(sale_date) as last_sale_date
from (
    select *, sale_date - lag(sale_date) over (partition by store_id, brand_id order by sale_date) as gap
    from {{pair_sales}}
    where qty > 0
)
where gap is not null
group by store_id, brand_id
