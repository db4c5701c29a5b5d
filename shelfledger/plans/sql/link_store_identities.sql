with recursive names as (
    select distinct id_store, lower(trim(regexp_replace(store_name, '[\pZ\t-\r\x1c-\x1f\x85]+', ' ', 'g'), ' ')) as name
    from (
        select id_store, store_name from dim_store
        union
        select id_store, store_name from {{typed_lines}} where is_laptop and has_key
    )
), links as (
    select distinct one.id_store, other.id_store as neighbour
    from names one join names other using (name)
    where name not in ('', 'unknown store')
), reach as (
    select id_store, id_store as member from names
    union
    select reach.id_store, neighbour from reach join links on links.id_store = member
)
select id_store, min(member) as site_id, count(*) as site_size from reach group by id_store
