with counts as (
    select upload_id, count(*) filter (is_first) as inserted, count(*) filter (not is_first) as updated,
        max(fact_date) as last_date
    from {{fact_versions}}
    group by upload_id
), limits as (
    select upload_id, string_agg(rule_name, ', ' order by rule_name) as rule_names
    from {{check_upload_constraints}}
    group by upload_id
)
select upload_id, upload_type, file_name, coalesce(dated.stock_date, last_date) as upload_date, uploaded_by,
    coalesce(inserted, 0) as rows_inserted, coalesce(updated, 0) as rows_updated,
    if(verdict = 'ok' and rule_names is null, 'success', 'failed') as status,
    case verdict
        when 'unsupported_type' then 'Unsupported file type: expected .csv, .xlsx, .xlsm, .xls'
        when 'missing_columns' then 'Missing required columns: ' || missing
        else 'Storage limits exceeded: ' || rule_names
    end as error_message
from uploads
join {{validate_uploads}} using (upload_id, upload_type)
left join {{resolve_stock_dates}} dated using (upload_id)
left join counts using (upload_id)
left join limits using (upload_id)
