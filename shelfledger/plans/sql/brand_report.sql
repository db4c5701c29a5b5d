with report_dates as (select date '2026-03-30' as sales_date, date '2026-03-29' as stock_date),
    sales as (select * from fact_sales join dim_brand on dim_brand.id = brand_id),
    stock as (select * from fact_stock join dim_brand on dim_brand.id = brand_id)
select * exclude (sales_date, stock_date) from {{brand_reports_for_dates}}
