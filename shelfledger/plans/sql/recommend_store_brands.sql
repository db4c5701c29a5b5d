with sells as (
    select *, count(*) over (partition by brand_id) as stores, count(*) over (partition by store_id) as brands
    from (select distinct store_id, brand_id from {{pair_sales}} where qty > 0)
), similarities as (
    select one.brand_id as sold_id, other.brand_id, count(*) / sqrt(one.stores * other.stores) as similarity
    from sells one join sells other using (store_id)
    group by one.brand_id, other.brand_id, one.stores, other.stores
), scores as (
    select store_id, similarities.brand_id, sum(similarity) / brands as score
    from sells join similarities on sold_id = sells.brand_id
    group by store_id, similarities.brand_id, brands
)
select *, (row_number() over (partition by store_id order by round(score, 9) desc, brand_id))::int as position
from scores anti join sells using (store_id, brand_id)
qualify position <= 3
