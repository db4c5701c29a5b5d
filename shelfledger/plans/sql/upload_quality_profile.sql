select upload_id, upload_type, count(row_no) as lines,
    count(*) filter (not is_laptop) as other_goods,
    count(*) filter (is_laptop and not has_key) as dropped,
    count(*) filter (is_laptop and has_key) as kept,
    count(cells) - count(distinct cells) as repeats,
    count(distinct id_store) filter (is_laptop and has_key) as stores,
    min(sale_date) filter (is_laptop and has_key) as first_date,
    max(sale_date) filter (is_laptop and has_key) as last_date
from uploads left join {{typed_lines}} using (upload_id, upload_type)
where upload_type in ('sales', 'stock')
group by upload_id, upload_type
