-- The lines of both extracts with every cell cleaned; an invalid date or store is null.
with numbers as materialized {{number_cells}}
select upload_type, upload_id, row_no, is_laptop, cells, dates.sale_date, store.truncated as id_store,
    store.truncated is not null and (upload_type = 'stock' or dates.sale_date is not null) as has_key,
    coalesce(nullif(regexp_replace(store_name, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'), ''), 'UNKNOWN STORE') as store_name,
    nullif(regexp_replace(product_code, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'), '') as product_code,
    coalesce(regexp_replace(inventory_status, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'), '') as inventory_status,
    coalesce(nullif(lower(trim(regexp_replace(main_category, '[\pZ\t-\r\x1c-\x1f\x85]+', ' ', 'g'), ' ')), ''), 'unknown') as category,
    forms.brand, coalesce(units.whole, 0) as qty, coalesce(amount.money, 0) as revenue
from {{raw_lines}} line
join {{brand_forms}} forms
    on forms.feed = upload_type and forms.raw = coalesce(if(upload_type = 'sales', brand_name, product_name), '')
left join {{sale_date_cells}} dates on dates.cell = line.date_text
left join numbers store on store.cell = line.id_store
left join numbers units on units.cell = line.quantity
left join numbers amount on amount.cell = line.revenue
