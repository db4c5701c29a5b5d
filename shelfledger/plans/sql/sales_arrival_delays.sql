with first_arrivals as (
    select uploaded_by, (uploaded_at::date - fact_date)::int as delay_days
    from {{applied_rows}}
    anti join (
        select sale_date as fact_date, id_store from fact_sales join dim_store on store_id = dim_store.id
    ) using (fact_date, id_store)
    where upload_type = 'sales'
    qualify row_number() over (partition by fact_date, id_store order by turn) = 1
)
select distinct uploaded_by, delay_days, count(*) over (partition by uploaded_by, delay_days) as store_days,
    cume_dist() over (partition by uploaded_by order by delay_days) as share_arrived
from first_arrivals
