with facts as (
    select sale_date as report_date, store_id, true as is_sale from fact_sales
    union
    select stock_date, store_id, false from fact_stock
), calendar as (
    select unnest(generate_series(min(report_date), max(report_date), interval 1 day))::date as report_date from facts
)
select report_date, count(*) filter (is_sale) > 0 as has_sales, count(*) filter (not is_sale) > 0 as has_snapshot,
    max(if(has_snapshot, report_date, null)) over (order by report_date) as last_snapshot_date,
    count(store_id) filter (is_sale) as selling_stores, count(store_id) filter (not is_sale) as stocked_stores,
    count(distinct store_id) - stocked_stores as stores_without_stock
from calendar left join facts using (report_date)
group by report_date
