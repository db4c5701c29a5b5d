-- The prepared rows of the uploads that fit the warehouse, with each upload's turn.
select *, turn = max(turn) over (partition by upload_type, fact_date, id_store, brand) as is_last
from (
    select checked.*, upload_type, uploaded_by, uploaded_at, dense_rank() over (order by uploaded_at, upload_id) as turn
    from {{checked_rows}} checked join uploads using (upload_id)
    qualify not bool_or(brand_length or store_name_length or quantity_range or revenue_range) over (partition by upload_id)
)
