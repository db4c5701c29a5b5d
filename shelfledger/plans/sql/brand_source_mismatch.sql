with usual as (
    select upload_type, product_code, first(brand order by lines desc, brand) as brand, sum(lines)::bigint as lines
    from (select upload_type, product_code, brand, count(*) as lines from {{typed_lines}} where is_laptop and has_key group by all)
    group by upload_type, product_code
)
select product_code, sold.brand as sales_brand, stocked.brand as stock_brand, sold.lines as sales_lines,
    stocked.lines as stock_lines
from usual sold join usual stocked using (product_code)
where sold.upload_type = 'sales' and stocked.upload_type = 'stock' and sold.brand <> stocked.brand
