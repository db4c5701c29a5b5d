-- The lines of both extracts, each with whether it is a laptop line and with its cells as one list.
select *, coalesce(lower(main_category) like '%laptop%' and lower(sub_category) like '%laptop%', false) as is_laptop
from (
    select 'sales' as upload_type, *, list_value(*columns(* exclude (upload_id, row_no))) as cells from sales_extract
    union all by name
    select 'stock' as upload_type, *, list_value(*columns(* exclude (upload_id, row_no))) as cells from stock_extract
)
