with report_dates as (
    select day::date as sales_date, day::date as stock_date
    from (select unnest(generate_series(min(sale_date), max(sale_date), interval 1 day)) as day from fact_sales)
),
    sales as (select * from fact_sales join dim_brand on dim_brand.id = brand_id),
    stock as (select * from fact_stock join dim_brand on dim_brand.id = brand_id)
select * exclude (stock_date) rename (sales_date as report_date) from {{brand_reports_for_dates}}
