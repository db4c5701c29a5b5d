select upload_id, stock_date, id_store, brand, arg_max(store_name, row_no) as store_name,
    sum(new_stock)::bigint as new_stock, sum(error_new_units)::bigint as error_new_units,
    sum(demo_units)::bigint as demo_units, sum(new_stock + error_new_units + demo_units)::bigint as stock_volume
from {{clean_stock_lines}} join {{resolve_stock_dates}} using (upload_id)
where upload_id in (select upload_id from {{validate_uploads}} where verdict = 'ok')
group by upload_id, stock_date, id_store, brand
