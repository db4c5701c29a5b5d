with facts as (
    select 'fact_sales' as table_name, id, sale_date as fact_date, store_id, brand_id,
        day_qty is null or day_revenue is null as null_measure, false as volume_mismatch
    from fact_sales
    union all
    select 'fact_stock', id, stock_date, store_id, brand_id,
        new_stock is null or demo_units is null or stock_volume is null,
        coalesce(stock_volume, 0) <> coalesce(new_stock::bigint, 0) + coalesce(error_new_units, 0) + coalesce(demo_units, 0)
    from fact_stock
), flags as (
    select table_name, id, null_measure, volume_mismatch,
        not exists (select 1 from dim_store where dim_store.id = store_id) as no_store,
        not exists (select 1 from dim_brand where dim_brand.id = brand_id) as no_brand,
        store_id is not null and brand_id is not null
            and count(*) over (partition by table_name, fact_date, store_id, brand_id) > 1 as duplicate_key
    from facts
    union all by name
    select 'dim_store' as table_name, id, count(*) over (partition by id_store) > 1 as duplicate_key,
        length(store_name) > 255 as too_long
    from dim_store
    union all by name
    select 'dim_brand' as table_name, id, count(*) over (partition by brand) > 1 as duplicate_key,
        length(brand) > 100 as too_long
    from dim_brand
)
select table_name, id, rule_name
from flags unpivot (is_broken for rule_name in (no_store, no_brand, duplicate_key, null_measure, volume_mismatch, too_long))
where is_broken
