with days as {{store_days}},
filled as (
    select store_id, sale_date, coalesce(day_rev, 0) as day_rev
    from (
        select store_id, unnest(generate_series(min(sale_date), max(sale_date), interval 1 day))::date as sale_date
        from days
        group by store_id
    )
    left join days using (store_id, sale_date)
)
select *,
    sum(day_rev) over (partition by store_id order by sale_date rows 6 preceding) as rev_7d,
    sum(day_rev) over (partition by store_id order by sale_date rows 27 preceding) as rev_28d,
    sum(day_rev) over (partition by store_id, date_trunc('month', sale_date) order by sale_date) as mtd_rev
from filled
