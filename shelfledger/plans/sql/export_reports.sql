select *
from (
    select 'BRAND LEVEL' as sheet, position, unnest(range(2, 13))::int as col_no, brand as row_label,
        unnest(['DAY Qty', 'DAY Rev (IDR)', 'MTD Qty', 'MTD Rev (IDR)', 'SP Qty', 'SP Rev', 'New', 'Error (New)',
            'Display', 'Stock Day', 'GROWTH RATE']) as header,
        unnest([day_qty, round(day_rev), mtd_qty, round(mtd_rev), sp_qty, round(sp_rev), new_stock, error_new_units,
            demo_units])::bigint as amount,
        unnest(list_resize([]::double[], 9) || [stock_day, growth_rate]) as ratio
    from {{brand_report}}
    union all
    select 'SHOP LEVEL', store_position, 2 * brand_position + unnest([0, 1]), store_name,
        coalesce(brand, 'TOTAL') || unnest([' DAY Rev', ' MTD Rev']), round(unnest([day_rev, mtd_rev]))::bigint, null
    from {{store_report}}
)
where exists (select 1 from fact_stock where stock_date = date '2026-03-29')
