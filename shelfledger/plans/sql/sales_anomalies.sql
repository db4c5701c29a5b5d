with days as {{store_days}},
medians as (
    select store_id, list_sort(list(day_rev))[(count(*) + 1) // 2] as median_rev from days group by store_id having count(*) >= 14
), spreads as (
    select store_id, median_rev, list_sort(list(abs(day_rev - median_rev)))[(count(*) + 1) // 2] as spread
    from days join medians using (store_id)
    group by store_id, median_rev
)
select *, if(day_rev > median_rev, 'high', 'low') as direction
from days join spreads using (store_id)
where spread > 0 and abs(day_rev - median_rev) > 6 * spread
