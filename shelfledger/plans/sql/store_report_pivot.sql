select store_position as position, id_store, store_name, id_store is null as is_total,
    list(brand order by brand_position) as brands,
    list(day_rev order by brand_position) as day_revs,
    list(mtd_rev order by brand_position) as mtd_revs,
    sum(day_rev) as total_day_rev, sum(mtd_rev) as total_mtd_rev
from {{store_report}}
where brand is not null
group by store_position, id_store, store_name
