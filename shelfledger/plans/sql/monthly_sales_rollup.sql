with sums as (
    select month_start, ['store_brand', 'store', 'brand', 'all'][grouping(id_store, brand) + 1] as grain, id_store, brand,
        sum(qty)::bigint as qty, sum(revenue) as revenue, count(distinct sale_date) as selling_days
    from (select *, date_trunc('month', sale_date)::date as month_start from {{named_sales}})
    group by month_start, cube (id_store, brand)
)
select sums.*, if(total.revenue = 0, 0, sums.revenue::double / total.revenue::double) + 0.0 as revenue_share,
    coalesce(earlier.revenue, 0) as previous_revenue
from sums
join sums total on total.month_start = sums.month_start and total.grain = 'all'
left join sums earlier on earlier.month_start = sums.month_start - interval 1 month
    and earlier.id_store is not distinct from sums.id_store and earlier.brand is not distinct from sums.brand
