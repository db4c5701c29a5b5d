select date_trunc('month', sale_date)::date as month_start, brand,
    sum(greatest(qty, 0))::bigint as sold_qty, sum(greatest(-qty, 0))::bigint as returned_qty,
    sum(greatest(revenue, 0)) as gross_rev, sum(greatest(-revenue, 0)) as refunded_rev,
    if(sold_qty = 0, 0, returned_qty / sold_qty) + 0.0 as return_rate
from {{clean_sales_lines}}
semi join (select *, fact_date as sale_date from {{applied_rows}} where is_last and upload_type = 'sales')
    using (upload_id, sale_date, id_store, brand)
group by month_start, brand
