select upload_id, fact_date as sale_date, id_store, brand,
    case when is_first then 'inserted' when old_qty = day_qty and old_revenue = day_revenue then 'unchanged' else 'changed' end
        as outcome,
    old_qty, old_revenue::decimal(18, 2) as old_revenue, day_qty as new_qty, day_revenue::decimal(18, 2) as new_revenue
from {{fact_versions}}
where upload_type = 'sales' and turn > 0
