select upload_id, inventory_status,
    case inventory_status
        when '1-New' then 'new_stock'
        when '5-Error (New)' then 'error_new_units'
        when '3-Show' then 'demo_units'
        when '7-Show (Sample)' then 'demo_units'
        else 'ignored'
    end as bucket,
    count(*) as lines, sum(qty)::bigint as units, count(distinct id_store) as stores,
    bucket = 'ignored' and regexp_replace(lower(inventory_status), '[\pZ\t-\r\x1c-\x1f\x85]', '', 'g')
        in ('1-new', '5-error(new)', '3-show', '7-show(sample)') as near_miss
from {{clean_stock_lines}}
group by upload_id, inventory_status
