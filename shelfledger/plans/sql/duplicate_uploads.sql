select upload_id, upload_type, first_value(upload_id) over copies as original_upload_id, len(content) as lines,
    file_name = first_value(file_name) over copies as same_name
from (select upload_id, upload_type, list(cells order by cells) as content from {{raw_lines}} group by upload_id, upload_type)
join uploads using (upload_id, upload_type)
window copies as (partition by upload_type, content order by uploaded_at, upload_id)
qualify upload_id <> original_upload_id
