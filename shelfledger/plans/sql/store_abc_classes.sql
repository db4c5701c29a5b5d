with ranked as (
    select *, (row_number() over best_first)::int as store_rank, sum(mtd_rev) over best_first as so_far,
        sum(mtd_rev) over (partition by brand_id) as total
    from (
        select brand_id, store_id, sum(revenue) as mtd_rev
        from {{pair_sales}}
        where sale_date between date '2026-03-01' and date '2026-03-30'
        group by brand_id, store_id
        having mtd_rev > 0
    )
    window best_first as (partition by brand_id order by mtd_rev desc, store_id)
)
select brand_id, store_id, mtd_rev, store_rank, so_far::double / total::double as cumulative_share,
    case when (so_far - mtd_rev) * 100 < total * 80 then 'A' when (so_far - mtd_rev) * 100 < total * 95 then 'B' else 'C' end
        as abc_class
from ranked
