select fact_date as sale_date, id_store, brand, day_qty, day_revenue::decimal(18, 2) as day_revenue,
    uploaded_by, uploaded_at
from {{fact_versions}}
where upload_type = 'sales' and is_final
