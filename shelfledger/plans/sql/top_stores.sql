select id_store, store_name, round(mtd_rev)::bigint as mtd_revenue,
    replace(format('Rp {:,}', mtd_revenue), ',', '.') as label,
    store_position as store_rank, (row_number() over (order by store_position desc))::int as position
from {{store_report}}
where brand is null and id_store is not null and store_position <= 15
