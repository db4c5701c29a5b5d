select id as fact_id, sale_date, if(month(sale_date) = 3, 'mtd', 'same_period') as period_name,
    sale_date = date '2026-03-15' as is_day, id_store, store_name, brand, qty as day_qty, revenue as day_revenue
from {{named_sales}}
where year(sale_date) = 2026 and month(sale_date) in (2, 3) and day(sale_date) <= 15
