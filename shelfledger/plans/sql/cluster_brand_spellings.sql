with recursive brands as (
    select brand, sum(lines)::bigint as lines, lower(brand) as word from {{normalize_brands}} group by brand
), shortened as (
    select brand, word, place, word[:place - 1] || word[place + 1:] as rest
    from (select *, unnest(range(1, length(word) + 2)) as place from brands where length(brand) >= 4)
), links as (
    select distinct one.brand, other.brand as neighbour
    from shortened one join shortened other using (rest)
    where one.place = other.place or rest in (one.word, other.word)
), reach as (
    select brand, brand as member from brands
    union
    select reach.brand, neighbour from reach join links on links.brand = member
)
select own.brand, own.lines, first(member order by other.lines desc, member) as suggested_brand, count(*) as group_size
from reach join brands own on own.brand = reach.brand join brands other on other.brand = member
group by own.brand, own.lines
