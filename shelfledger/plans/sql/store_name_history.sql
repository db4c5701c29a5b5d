with names as (
    select id_store, store_name, 0 as turn from dim_store
    union all by name
    select id_store, store_name, turn, upload_id, uploaded_at from {{applied_rows}} where names_store
), renames as (
    select * from names qualify store_name is distinct from lag(store_name) over (partition by id_store order by turn)
)
select id_store, (row_number() over by_turn)::int as version, store_name, upload_id, uploaded_at as valid_from,
    lead(uploaded_at) over by_turn as valid_to
from renames
window by_turn as (partition by id_store order by turn)
