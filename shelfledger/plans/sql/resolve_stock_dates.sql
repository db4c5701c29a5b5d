select upload_id, name_date,
    coalesce(typed, name_date, (select max(sale_date) from fact_sales), uploaded_at::date) as stock_date,
    case when typed is not null then 'typed' when name_date is not null then 'file_name' else 'fallback' end as date_source
from (
    select upload_id, uploaded_at, stock_date as typed,
        list_max([
            try_cast(stamp[1:4] || '-' || stamp[5:6] || '-' || stamp[7:8] as date)
            for stamp in regexp_extract_all(file_name, '20[0-9]{6}')
        ]) as name_date
    from uploads
    where upload_type = 'stock'
)
