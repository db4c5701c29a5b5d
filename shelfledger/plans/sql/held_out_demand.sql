-- The rows of the demand forecast without the forecast itself.
select store_id, brand_id,
    coalesce(sum(qty) filter (sale_date between date '2026-03-18' and date '2026-03-31'), 0)::bigint as actual_qty,
    coalesce(sum(qty) filter (sale_date between date '2026-03-04' and date '2026-03-17'), 0)::bigint as baseline_qty
from {{pair_sales}}
group by store_id, brand_id
having min(sale_date) <= date '2026-03-17'
