with sales as {{named_sales}},
calendar as (
    select unnest(generate_series(min(sale_date), max(sale_date), interval 1 day))::date as report_date from sales
), leaders as (
    select report_date, id_store, store_name, sum(revenue) as mtd_rev,
        (row_number() over (partition by report_date order by mtd_rev desc, store_name, id_store))::int as store_rank
    from calendar join sales on date_trunc('month', sale_date) = date_trunc('month', report_date) and sale_date <= report_date
    group by report_date, id_store, store_name
    qualify store_rank <= 15
)
select today.*, yesterday.store_rank as previous_rank
from leaders today
left join leaders yesterday on yesterday.id_store = today.id_store and yesterday.report_date = today.report_date - 1
