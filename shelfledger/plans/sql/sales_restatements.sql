with differences as (
    select sale_date, brand, old.id is null as is_added,
        coalesce(new.day_qty, 0) - coalesce(old.qty, 0) as qty_change,
        coalesce(new.day_revenue, 0)::decimal(38, 2) - coalesce(old.revenue, 0) as revenue_change
    from {{load_sales}} new left join {{named_sales}} old using (sale_date, id_store, brand)
    where sale_date <= (select max(sale_date) from fact_sales)
)
select date_trunc('month', sale_date)::date as month_start, brand, min(sale_date) as first_date,
    count(*) filter (is_added) as added_facts, count(*) filter (not is_added) as changed_facts,
    sum(qty_change)::bigint as qty_change, sum(revenue_change) as revenue_change
from differences
where is_added or qty_change <> 0 or revenue_change <> 0
group by month_start, brand
