-- The stored stock facts that match both dimensions.
select fact.*, id_store, store_name, brand
from fact_stock fact
join dim_store on dim_store.id = store_id
join dim_brand on dim_brand.id = brand_id
