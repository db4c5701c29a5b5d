select brand, unnest(['New', 'Error (New)', 'Display']) as stock_type,
    unnest([new_stock, error_new_units, demo_units]) as units, new_stock + error_new_units + demo_units as brand_units,
    (row_number() over (order by brand_units desc, brand))::int as position
from {{brand_report}}
where not is_total
