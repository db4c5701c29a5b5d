with vectors as (
    select vec_id, [floor(1024 * component::double)::bigint for component in embedding] as integers
    from embeddings
    where len([component for component in embedding if isfinite(component)]) = len(embedding)
), scored as (
    select asking.vec_id as query_id, found.vec_id,
        list_sum([pair[1] * pair[2] for pair in list_zip(asking.integers, found.integers)])::bigint as score
    from vectors asking join vectors found on found.vec_id <> asking.vec_id
    where asking.vec_id % 100 = 0
)
select query_id, (row_number() over (partition by query_id order by score desc, vec_id))::int as rank, vec_id, score
from scored
qualify rank <= 10
