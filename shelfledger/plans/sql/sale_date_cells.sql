-- Every valid date cell of the sales extract.
select cell, sale_date
from (
    select cell, try_strptime(trimmed, '%d/%m/%Y')::date as sale_date
    from (select distinct date_text as cell, regexp_replace(date_text, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g') as trimmed from sales_extract)
    where regexp_full_match(trimmed, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
)
where sale_date >= date '0001-01-01'
