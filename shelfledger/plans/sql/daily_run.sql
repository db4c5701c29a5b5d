with facts as materialized {{loaded_facts}},
    report_dates as (
        select coalesce(max(fact_date) filter (upload_type = 'sales'), date '2026-06-16') as sales_date,
            coalesce(max(fact_date) filter (upload_type = 'stock'), sales_date) as stock_date
        from facts
    ),
    sales as (select * rename (fact_date as sale_date) from facts where upload_type = 'sales' and brand is not null),
    stock as (select * rename (fact_date as stock_date) from facts where upload_type = 'stock' and brand is not null)
select * from {{brand_reports_for_dates}}
