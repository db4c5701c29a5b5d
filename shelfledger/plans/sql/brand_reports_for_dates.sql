-- The brand report for each row of `report_dates`, over the branded facts `sales` and `stock`.
-- The enclosing statement defines those three.
with month_to_date as (
    select sales_date, brand, sum(day_qty) filter (sale_date = sales_date) as day_qty,
        sum(day_revenue) filter (sale_date = sales_date) as day_rev, sum(day_qty) as mtd_qty, sum(day_revenue) as mtd_rev
    from report_dates join sales on date_trunc('month', sale_date) = date_trunc('month', sales_date)
    where sale_date <= sales_date
    group by sales_date, brand
), same_period as (
    select sales_date, brand, sum(day_qty) as sp_qty, sum(day_revenue) as sp_rev
    from report_dates join sales on date_trunc('month', sale_date) = date_trunc('month', sales_date) - interval 1 month
    where day(sale_date) <= day(sales_date)
    group by sales_date, brand
), snapshot as (
    select sales_date, brand, sum(columns('new_stock|error_new_units|demo_units|stock_volume'))
    from report_dates join stock using (stock_date)
    group by sales_date, brand
), listed as (
    select * from month_to_date full join snapshot using (sales_date, brand) left join same_period using (sales_date, brand)
), report as (
    select sales_date, brand, false as is_total, coalesce(columns(* exclude (sales_date, brand)), 0) from listed
    union all
    select sales_date, 'GRAND TOTAL', true, coalesce(sum(columns(listed.* exclude (sales_date, brand))), 0)
    from report_dates left join listed using (sales_date)
    group by sales_date
)
select sales_date, stock_date, brand, day_qty::bigint as day_qty, day_rev, mtd_qty::bigint as mtd_qty, mtd_rev,
    sp_qty::bigint as sp_qty, sp_rev, new_stock::bigint as new_stock, error_new_units::bigint as error_new_units,
    demo_units::bigint as demo_units,
    if(mtd_qty = 0, 0, if(is_total, new_stock + error_new_units + demo_units, stock_volume) / (mtd_qty / day(sales_date)))
        + 0.0 as stock_day,
    if(sp_rev = 0, 0, (mtd_rev - sp_rev)::double / sp_rev::double) + 0.0 as growth_rate,
    is_total, (row_number() over (partition by sales_date order by is_total, mtd_rev desc, brand))::int as position
from report join report_dates using (sales_date)
