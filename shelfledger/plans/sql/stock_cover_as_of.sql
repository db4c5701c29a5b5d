select sale_date, sales.store_id, sales.brand_id, mtd_qty, stock_date, stock_volume,
    (sale_date - stock_date)::int as age_days,
    if(mtd_qty = 0, stock_volume * 0, stock_volume / (mtd_qty / day(sale_date))) + 0.0 as stock_day
from (
    select *, (sum(qty) over (partition by store_id, brand_id, date_trunc('month', sale_date) order by sale_date))::bigint as mtd_qty
    from {{pair_sales}}
) sales
asof left join {{pair_stock}} stock
    on sales.store_id = stock.store_id and sales.brand_id = stock.brand_id and sale_date >= stock_date
