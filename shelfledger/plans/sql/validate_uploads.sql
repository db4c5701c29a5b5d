with required(upload_type, names) as (
    values
        ('sales', ['DATE', 'IDStore', 'Store Name', 'MainCategory', 'SubCategory', 'Product code', 'Product name',
            'Brand name', 'InventoryStatus', 'TypeofOutput', 'Quantity_1', 'REVENUE']),
        ('stock', ['ID Store', 'Store Name', 'Main Category', 'Sub Category', 'ID Model', 'Product code',
            'Product name', 'Inventory Status', 'Quantity_1', 'QUANTITYEX'])
), checked as (
    select *, [name for name in names if not coalesce(list_contains(header_names, name), false)] as lacking
    from uploads join required using (upload_type)
)
select upload_id, upload_type,
    case
        when not regexp_matches(lower(file_name), '\.(csv|xlsx|xlsm|xls)$') then 'unsupported_type'
        when len(lacking) > 0 then 'missing_columns'
        else 'ok'
    end as verdict,
    if(verdict = 'missing_columns', array_to_string(lacking, ', '), null) as missing
from checked
