with counted as (
    select *
    from {{typed_lines}} join uploads using (upload_id, upload_type)
    where upload_type = 'sales' and has_key
        and year(sale_date) = 2026 and month(sale_date) in (4, 5) and day(sale_date) <= 20
        and upload_id in (select upload_id from {{validate_uploads}} where verdict = 'ok')
        and upload_id not in (select upload_id from {{check_upload_constraints}})
    qualify rank() over (partition by sale_date, id_store, category, brand order by uploaded_at desc, upload_id desc) = 1
)
select category, brand,
    coalesce(sum(qty) filter (sale_date = date '2026-05-20'), 0)::bigint as day_qty,
    coalesce(sum(revenue) filter (sale_date = date '2026-05-20'), 0) as day_rev,
    coalesce(sum(qty) filter (month(sale_date) = 5), 0)::bigint as mtd_qty,
    coalesce(sum(revenue) filter (month(sale_date) = 5), 0) as mtd_rev,
    coalesce(sum(qty) filter (month(sale_date) = 4), 0)::bigint as sp_qty,
    coalesce(sum(revenue) filter (month(sale_date) = 4), 0) as sp_rev,
    if(sp_rev = 0, 0, (mtd_rev - sp_rev)::double / sp_rev::double) + 0.0 as growth_rate,
    (row_number() over (partition by category order by mtd_rev desc, brand))::int as position
from counted
group by category, brand
having max(month(sale_date)) = 5
