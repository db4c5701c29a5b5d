select upload_id, row_no, id_store, store_name, product_code, brand, inventory_status, qty,
    if(inventory_status = '1-New', qty, 0) as new_stock,
    if(inventory_status = '5-Error (New)', qty, 0) as error_new_units,
    if(inventory_status in ('3-Show', '7-Show (Sample)'), qty, 0) as demo_units
from {{typed_lines}}
where upload_type = 'stock' and is_laptop and has_key
