-- The revenue of each store on each day with facts.
select store_id, sale_date, coalesce(sum(day_revenue), 0) as day_rev
from fact_sales
where store_id is not null
group by store_id, sale_date
