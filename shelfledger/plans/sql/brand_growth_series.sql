select brand, growth_rate * 100 as growth_percent, growth_percent >= 0 as non_negative,
    (row_number() over (order by growth_percent desc, brand))::int as position
from {{brand_report}}
where not is_total
