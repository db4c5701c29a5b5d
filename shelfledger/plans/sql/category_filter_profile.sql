select upload_type, main_category, sub_category, bool_and(is_laptop) as kept, count(*) as lines
from (
    select upload_type, is_laptop, coalesce(if(
        upload_type = 'sales',
        regexp_replace(columns('_category'), '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'),
        regexp_replace(trim(regexp_replace(columns('_category'), '[\pZ\t-\r\x1c-\x1f\x85]+', ' ', 'g'), ' '), '^[0-9]+ - ', '')
    ), '')
    from {{raw_lines}}
)
group by upload_type, main_category, sub_category
