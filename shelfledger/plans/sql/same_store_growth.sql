with sales as (
    select *, min(month(sale_date)) over store as first_month, max(month(sale_date)) over store as last_month
    from {{named_sales}}
    where sale_date between date '2026-02-01' and date '2026-03-30'
    window store as (partition by id_store)
)
select brand, count(distinct id_store) filter (first_month < last_month) as comparable_stores,
    coalesce(sum(revenue) filter (first_month < month(sale_date)), 0) as comparable_mtd_rev,
    coalesce(sum(revenue) filter (month(sale_date) < last_month), 0) as comparable_sp_rev,
    coalesce(sum(revenue) filter (first_month = 3), 0) as gained_rev,
    coalesce(sum(revenue) filter (last_month = 2), 0) as lost_rev,
    if(comparable_sp_rev = 0, 0, (comparable_mtd_rev - comparable_sp_rev)::double / comparable_sp_rev::double) + 0.0
        as comparable_growth
from sales
group by brand
