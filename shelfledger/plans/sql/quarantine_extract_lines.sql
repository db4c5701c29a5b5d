with checked as (
    select upload_type, upload_id, row_no, unnest(['date_text', 'id_store', 'quantity', 'revenue']) as column_name,
        unnest([date_text, id_store, quantity, revenue]) as raw_text
    from {{raw_lines}}
    where is_laptop
)
select checked.*,
    if(bool_or(column_name in ('date_text', 'id_store')) over (partition by upload_type, upload_id, row_no), 'dropped', 'zeroed')
        as effect
from checked
left join {{sale_date_cells}} dates on dates.cell = raw_text
left join {{number_cells}} numbers on numbers.cell = raw_text
where (upload_type = 'sales' or column_name in ('id_store', 'quantity'))
    and if(column_name = 'date_text', dates.cell, numbers.cell) is null
