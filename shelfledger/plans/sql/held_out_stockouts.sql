-- The rows of the stock-out prediction without the risk itself.
select store_id, brand_id, today.new_stock, later.new_stock <= 0 as ran_out
from {{pair_stock}} today
left join (select * from {{pair_stock}} where stock_date = date '2026-03-29') later using (store_id, brand_id)
where today.stock_date = date '2026-03-22' and today.new_stock > 0
