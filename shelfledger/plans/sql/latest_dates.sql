select sales_date, stock_date, (sales_date - stock_date)::int as stock_lag_days,
    exists (select 1 from fact_stock where fact_stock.stock_date = sales_date) as same_day_snapshot
from (
    select sales_date, coalesce((select max(stock_date) from fact_stock), sales_date) as stock_date
    from (select coalesce(max(sale_date), date '2026-06-16') as sales_date from fact_sales)
)
