-- The brand of every sales brand cell and of every stock product name.
with texts as (
    select feed, raw, count(*) as lines, trim(regexp_replace(raw, '[\pZ\t-\r\x1c-\x1f\x85]+', ' ', 'g'), ' ') as squashed
    from (
        select 'sales' as feed, coalesce(brand_name, '') as raw from sales_extract
        union all
        select 'stock', coalesce(product_name, '') from stock_extract
    )
    group by feed, raw
), words as (
    select *, case
        when feed = 'sales' then squashed
        when lower(squashed) like 'macbook%' then 'Apple'
        when lower(squashed) like 'laptop %' then trim(split_part(split_part(squashed, ' ', 2), '/', 1), '.,;:()[]{}')
        else ''
    end as word
    from texts
)
select feed, raw, lines, squashed, case
    when lower(word) in ('', 'nan') then 'UNKNOWN'
    when fixed is not null then fixed
    else array_to_string([upper(run[1]) || lower(run[2:]) for run in regexp_extract_all(word, '\pL+|\PL+')], '')
end as brand
from words
left join unnest(['Lenovo', 'Asus', 'Acer', 'HP', 'Dell', 'MSI', 'Apple', 'Axioo', 'Advan']) as spellings(fixed)
    on upper(fixed) = upper(word)
