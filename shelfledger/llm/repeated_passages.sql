with split as (
    select doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') as words from documents
), windows as (
    select doc_id, unnest(range(1, len(words) - 33)) as place,
        unnest([array_to_string(words[first:first + 34], ' ') for first in range(1, len(words) - 33)]) as passage
    from split
), removed as (
    select distinct doc_id, unnest(range(place, place + 35)) as place
    from (from windows qualify count(*) over (partition by passage) > 1)
), kept as (
    select doc_id, count(*) as n_kept, string_agg(word, ' ' order by place) as text
    from (select doc_id, unnest(words) as word, generate_subscripts(words, 1) as place from split)
    anti join removed using (doc_id, place)
    group by doc_id
)
select doc_id, len(words) as n_words, len(words) - coalesce(n_kept, 0) as n_removed,
    sha256(coalesce(text, '')) as kept_sha256
from split left join kept using (doc_id)
