select upload_id, rule_name, count(*) as violations
from {{checked_rows}}
unpivot (is_broken for rule_name in (brand_length, store_name_length, quantity_range, revenue_range))
where is_broken
group by upload_id, rule_name
