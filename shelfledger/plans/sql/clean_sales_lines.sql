select upload_id, row_no, sale_date, id_store, store_name, product_code, brand, qty, revenue
from {{typed_lines}}
where upload_type = 'sales' and is_laptop and has_key
