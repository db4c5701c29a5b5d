with brand_days as (
    select brand, sum(day_qty) as qty, sum(day_revenue)::double / qty as price
    from fact_sales join dim_brand on dim_brand.id = brand_id
    where day_qty > 0 and day_revenue > 0
    group by brand, sale_date
)
select brand, count(*) as days,
    if(min(qty) = max(qty), 0, covar_pop(ln(qty), ln(price)) / var_pop(ln(price))) as elasticity,
    avg(ln(qty)) - elasticity * avg(ln(price)) as intercept,
    if(min(qty) = max(qty), null, corr(ln(qty), ln(price)) ** 2) as r_squared
from brand_days
group by brand
having days >= 30 and max(price) * 100 > min(price) * 101
