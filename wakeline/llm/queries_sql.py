"""Brute-force DuckDB reference implementations of selected corpus queries, for small tables."""

_WORDS_SQL = r"regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+')"
_LOWER_CASE_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_FINITE_VECTORS = """(
    select vec_id, label, embedding::double[] as vector from embeddings
    where len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding))"""
_CONNECTED_COMPONENTS_CTE = """
reached(node, other) as (
    select a, b from links
    union
    select node, b from reached join links on a = other),
components as (select node, least(node, min(other)) as component_id from reached group by node)"""

REPEATED_PASSAGES = f"""
with split as (select doc_id, {_WORDS_SQL.format(text="text")} as words from documents),
placed as (select doc_id, unnest(words) as word, unnest(range(len(words))) as place from split),
windows as (
    select *, if(count(*) over ahead = 50, md5(string_agg(word, ' ') over ahead), null) as wording
    from placed
    window ahead as (partition by doc_id order by place rows between current row and 49 following)),
judged as (
    select *, wording is not null and doc_id > min(doc_id) over (partition by wording) as repeats
    from windows),
covered as (
    select *, bool_or(repeats) over (partition by doc_id order by place rows 49 preceding) as gone
    from judged)
select doc_id, count(word) as n_words, count(*) filter (gone) as n_removed,
    sha256(coalesce(string_agg(word, ' ' order by place) filter (not gone), '')) as kept_sha256
from documents left join covered using (doc_id)
group by doc_id"""

NEAR_DUPLICATE_DOCUMENTS = f"""
with recursive split as (select doc_id, {_WORDS_SQL.format(text=_LOWER_CASE_SQL)} as words from documents),
placed as (
    select doc_id, len(words) as n, unnest(words) as word, unnest(range(len(words))) as place
    from split),
shingles as (
    select distinct doc_id, concat_ws(' ', word, lead(word) over w, lead(word, 2) over w) as shingle
    from placed
    window w as (partition by doc_id order by place)
    qualify place < greatest(n - 2, 1)),
sizes as (select doc_id, count(*) as size from shingles group by doc_id),
shared as (
    select x.doc_id as a, y.doc_id as b, count(*) as size
    from shingles x join shingles y using (shingle) group by all),
links as (
    select a, b from shared join sizes x on x.doc_id = a join sizes y on y.doc_id = b
    where 100 * shared.size >= 85 * (x.size + y.size - shared.size)),
{_CONNECTED_COMPONENTS_CTE}
select doc_id, coalesce(size, 0) as n_shingles,
    coalesce(components.component_id, doc_id) as component_id,
    coalesce(components.component_id, doc_id) = doc_id as kept
from documents left join sizes using (doc_id) left join components on node = doc_id"""

EMBEDDING_GROUPS = f"""
with recursive usable as (from {_FINITE_VECTORS} where list_dot_product(vector, vector) > 0),
links as (
    select x.vec_id as a, y.vec_id as b from usable x join usable y using (label)
    where x.vec_id != y.vec_id and list_cosine_similarity(x.vector, y.vector) >= 0.93),
{_CONNECTED_COMPONENTS_CTE}
select vec_id, (select count(*) from links where a = vec_id) as n_links,
    coalesce(components.component_id, vec_id) as component_id,
    coalesce(components.component_id, vec_id) = vec_id as kept
from embeddings left join components on node = vec_id"""

NEAREST_BY_INNER_PRODUCT = f"""
with quantised as (
    select vec_id, list_transform(vector, lambda x: floor(1024 * x)) as vector
    from {_FINITE_VECTORS}),
scored as (
    select q.vec_id as query_id, c.vec_id, list_dot_product(q.vector, c.vector)::bigint as score
    from quantised q join quantised c on q.vec_id != c.vec_id
    where q.vec_id % 100 = 0)
select query_id,
    (row_number() over (partition by query_id order by score desc, vec_id))::int as rank,
    vec_id, score
from scored
qualify rank <= 10"""
