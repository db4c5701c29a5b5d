select fact_date as sale_date, id_store, brand, arg_max(upload_id, turn) over store_day as last_upload_id,
    coalesce(day_qty, 0) as day_qty, coalesce(day_revenue, 0)::decimal(18, 2) as day_revenue
from {{fact_versions}}
where upload_type = 'sales'
window store_day as (partition by fact_date, id_store)
qualify is_final and turn < max(turn) over store_day
