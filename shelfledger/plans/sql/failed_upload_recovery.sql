select failure.id, failure.upload_type, failure.file_name, failure.uploaded_at as failed_at,
    regexp_replace(regexp_split_to_array(failure.error_message, '[:\r\n]')[1], '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g') as error_kind,
    success.id as recovered_id,
    (epoch_us(success.uploaded_at) - epoch_us(failure.uploaded_at)) // 1000000 as wait_seconds
from upload_log failure
left join (select * from upload_log where status = 'success') success
    on success.upload_type = failure.upload_type and success.file_name = failure.file_name
    and (success.uploaded_at > failure.uploaded_at or success.uploaded_at = failure.uploaded_at and success.id > failure.id)
where failure.status = 'failed'
qualify row_number() over (partition by failure.id order by success.uploaded_at, success.id) = 1
