select brand,
    coalesce(stored_id, coalesce(max(stored_id) over (), 0) + rank() over (partition by stored_id order by brand)) as id,
    stored_id, if(stored_id is null, first_upload, null) as first_upload_id
from (select brand, id as stored_id from dim_brand)
full join (select brand, arg_min(upload_id, turn) as first_upload from {{applied_rows}} group by brand) using (brand)
