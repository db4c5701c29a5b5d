select brand, round(mtd_rev)::bigint as mtd_revenue, replace(format('Rp {:,}', mtd_revenue), ',', '.') as label, position
from {{brand_report}}
where not is_total
