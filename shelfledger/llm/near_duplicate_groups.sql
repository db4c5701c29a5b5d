with recursive split as (
    select doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) as words
    from documents
), sets as (
    select doc_id, list_distinct([
        array_to_string(words[place:place + 4], ' ') for place in range(1, greatest(len(words) - 3, sign(len(words)) + 1))
    ]) as shingles
    from split
), shingles as (
    select doc_id, len(shingles) as size, unnest(shingles) as shingle from sets
), links as (
    select one.doc_id, other.doc_id as linked_id
    from shingles one join shingles other using (shingle)
    group by one.doc_id, other.doc_id, one.size, other.size
    having 100 * count(*) >= 85 * (one.size + other.size - count(*))
), reached(doc_id, reached_id) as (
    select doc_id, doc_id from sets
    union
    select reached.doc_id, linked_id from reached join links on links.doc_id = reached_id
)
select doc_id, len(shingles) as n_shingles, component_id, doc_id = component_id as kept
from sets join (select doc_id, min(reached_id) as component_id from reached group by doc_id) using (doc_id)
