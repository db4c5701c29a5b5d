with days as {{store_days}},
missing as (
    select *, sale_date - (row_number() over (partition by store_id order by sale_date))::int as run
    from (
        select store_id,
            unnest(generate_series(min(sale_date), (select max(sale_date) from fact_sales), interval 1 day))::date as sale_date
        from days
        group by store_id
    )
    anti join days using (store_id, sale_date)
)
select id_store, store_name, min(sale_date) as gap_start, max(sale_date) as gap_end, count(*)::int as gap_days,
    gap_end = (select max(sale_date) from fact_sales) as ongoing
from missing join dim_store on dim_store.id = store_id
group by id_store, store_name, run
having gap_days >= 3
