-- Every valid number cell of the extracts: truncated, and rounded half to even to 0 and 2 places.
with cells as (
    select distinct cell, regexp_replace(cell, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g') as digits
    from (
        select unnest([id_store, quantity, revenue]) as cell from sales_extract
        union all
        select unnest([id_store, quantity]) from stock_extract
    )
), parts as (
    select cell, regexp_extract(
        digits, '^([+-]?)([0-9]*)\.?([0-9]*)[eE]?([+-]?[0-9]*)$', ['sign', 'whole', 'fraction', 'exponent']
    ) as part
    from cells
    where regexp_full_match(digits, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
), padded as (
    -- Zeros on both sides let the exponent move the point within the text.
    select cell, if(part.sign = '-', -1, 1) as sign,
        repeat('0', 100) || part.whole || part.fraction || repeat('0', 103) as digits,
        100 + length(part.whole)
            + greatest(-99, least(99, coalesce(try_cast(part.exponent as double), 0)))::int as point
    from parts
), cut as (
    select cell, sign,
        try_cast('0' || ltrim(left(digits, point), '0') as hugeint) as units,
        rtrim(substr(digits, point + 1), '0') as below_units,
        try_cast('0' || ltrim(left(digits, point + 2), '0') as hugeint) as cents,
        rtrim(substr(digits, point + 3), '0') as below_cents
    from padded
)
select cell,
    (sign * units)::bigint as truncated,
    (sign * (units + (below_units > '5' or below_units = '5' and units & 1 = 1)::int))::bigint as whole,
    ((sign * (cents + (below_cents > '5' or below_cents = '5' and cents & 1 = 1)::int))::decimal(20, 0)
        * 0.01)::decimal(18, 2) as money
from cut
where units < 1000000000000000
