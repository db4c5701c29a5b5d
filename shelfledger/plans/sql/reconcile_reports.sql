select brand, coalesce(sum(day_revenue), 0) as stored_rev,
    coalesce(sum(day_revenue) filter (brand is not null), 0) as brand_report_rev,
    coalesce(sum(day_revenue) filter (brand is not null and id_store is not null), 0) as store_report_rev,
    count(*) - count(id_store) as facts_without_store
from fact_sales
left join dim_store on dim_store.id = store_id
left join dim_brand on dim_brand.id = brand_id
where sale_date between date '2026-03-01' and date '2026-03-30'
group by brand
