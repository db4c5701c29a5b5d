-- The rows of the brand inference without the prediction itself.
with lines as (
    select upload_type, trim(regexp_replace(product_name, '[\pZ\t-\r\x1c-\x1f\x85]+', ' ', 'g'), ' ') as name, brand,
        count(*) as count
    from {{raw_lines}}
    join {{brand_forms}} on feed = upload_type and raw = coalesce(if(feed = 'sales', brand_name, product_name), '')
    where is_laptop
    group by all
)
select name as product_name, first(sold.brand order by sold.count desc, sold.brand) as sales_brand
from (select name from lines where upload_type = 'stock' and brand = 'UNKNOWN' and name <> '')
left join (select * from lines where upload_type = 'sales' and brand not in ('UNKNOWN', 'Unknown')) sold using (name)
group by name
