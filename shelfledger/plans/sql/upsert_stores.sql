select id_store,
    coalesce(stored_id, coalesce(max(stored_id) over (), 0) + rank() over (partition by outcome order by id_store)) as id,
    stored_id, store_name, outcome
from {{merged_stores}}
