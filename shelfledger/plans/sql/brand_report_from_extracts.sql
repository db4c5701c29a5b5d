with report_dates as (select date '2026-05-20' as sales_date, date '2026-05-17' as stock_date),
    kept as materialized (select * from {{applied_rows}} where is_last),
    sales as (select * rename (fact_date as sale_date) from kept where upload_type = 'sales'),
    stock as (select * rename (fact_date as stock_date) from kept where upload_type = 'stock')
select * exclude (sales_date, stock_date) from {{brand_reports_for_dates}}
