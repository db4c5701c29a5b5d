select upload_id, sale_date, id_store, brand, arg_max(store_name, row_no) as store_name,
    sum(qty)::bigint as day_qty, sum(revenue) as day_revenue
from {{clean_sales_lines}}
where upload_id in (select upload_id from {{validate_uploads}} where upload_type = 'sales' and verdict = 'ok')
group by upload_id, sale_date, id_store, brand
