-- Every value that a fact key takes during a load: the stored one at turn 0, then each upload's.
select *,
    row_number() over by_turn = 1 as is_first,
    lead(turn) over by_turn is null as is_final,
    lag(coalesce(day_qty, 0)) over by_turn as old_qty,
    lag(coalesce(day_revenue, 0)) over by_turn as old_revenue
from (
    select 'sales' as upload_type, 0 as turn, * rename (sale_date as fact_date) from {{named_sales}}
    union all by name
    select 'stock' as upload_type, 0 as turn, * rename (stock_date as fact_date) from {{named_stock}}
    union all by name
    select * from {{applied_rows}}
)
window by_turn as (partition by upload_type, fact_date, id_store, brand order by turn)
