select round(day_rev)::bigint as day_revenue, round(mtd_rev)::bigint as mtd_revenue, mtd_qty,
    new_stock + error_new_units + demo_units as stock_units, growth_rate * 100 as growth_percent,
    replace(format('Rp {:,}', day_revenue), ',', '.') as day_label,
    replace(format('Rp {:,}', mtd_revenue), ',', '.') as mtd_label,
    replace(printf('%.2f%% vs same period', growth_percent), '.', ',') as growth_label
from {{brand_report}}
qualify is_total and count(*) over () > 1
