"""Brute-force DuckDB reference SQL for the vector search and deduplication queries."""

NEAREST_VECTORS = """
with vectors as (
    select vec_id, list_transform(embedding, lambda x: floor(1024 * x::double)) as weights
    from embeddings
    where vec_id is not null and len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored as (
    select q.vec_id as query_id, c.vec_id, list_dot_product(q.weights, c.weights)::bigint as score
    from vectors q join vectors c on q.vec_id <> c.vec_id
    where q.vec_id % 100 = 0
)
select query_id, row_number() over (partition by query_id order by score desc, vec_id)::int as rank,
    vec_id, score
from scored
qualify rank <= 10
"""

# Connected-component CTEs for a recursive WITH that defines links(id, other) in both directions.
_CLASSES = """
reached(id, other) as (
    select id, other from links
    union
    select reached.id, links.other from reached join links on reached.other = links.id
), classes as (
    select id, least(id, min(other)) as component_id from reached group by id
)"""

TEXT_DUPLICATES = rf"""
with recursive split as (
    select doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) as words
    from documents
), placed as (
    select doc_id, len(words) as n_words, unnest(words) as word,
        generate_subscripts(words, 1) as place
    from split
), shingles as (
    select distinct doc_id, string_agg(word, ' ') over (
        partition by doc_id order by place rows between current row and 4 following
    ) as shingle
    from placed
    qualify place <= greatest(n_words - 4, 1)
), sizes as (
    select doc_id, count(*) as n from shingles group by doc_id
), common as (
    select a.doc_id as id, b.doc_id as other, count(*) as n
    from shingles a join shingles b on a.shingle = b.shingle and a.doc_id <> b.doc_id
    group by all
), links as (
    select id, other
    from common join sizes a on a.doc_id = id join sizes b on b.doc_id = other
    where 100 * common.n >= 85 * (a.n + b.n - common.n)
), {_CLASSES}
select doc_id, coalesce(n, 0) as n_shingles,
    coalesce(classes.component_id, doc_id) as component_id,
    coalesce(classes.component_id, doc_id) = doc_id as kept
from documents left join sizes using (doc_id) left join classes on id = doc_id
"""

VECTOR_DUPLICATES = f"""
with recursive vectors as (
    select vec_id, embedding::double[] as v
    from embeddings
    where len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        and len(list_filter(embedding, lambda x: x <> 0)) > 0
), links as (
    select a.vec_id as id, b.vec_id as other
    from vectors a join vectors b on a.vec_id <> b.vec_id
    where list_cosine_similarity(a.v, b.v) >= 0.9
), degrees as (
    select id as vec_id, count(*) as n from links group by id
), {_CLASSES}
select vec_id, coalesce(n, 0) as n_links,
    coalesce(classes.component_id, vec_id) as component_id,
    coalesce(classes.component_id, vec_id) = vec_id as kept
from embeddings left join degrees using (vec_id) left join classes on id = vec_id
"""
