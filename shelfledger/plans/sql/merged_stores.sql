-- The store dimension after a load, without the ids of new stores.
select id_store, dim_store.id as stored_id, coalesce(last_name, dim_store.store_name) as store_name,
    case when stored_id is null then 'inserted' when last_name <> dim_store.store_name then 'renamed' else 'unchanged' end
        as outcome
from dim_store
full join (
    select id_store, arg_max(store_name, turn) as last_name from {{applied_rows}} where names_store group by id_store
) using (id_store)
