"""Brute-force DuckDB reference SQL that computes the expected results of two corpus queries."""

NEAREST_VECTORS_SQL = """
with vectors as (
    select vec_id, [floor(1024 * x::double) for x in embedding] as vector
    from embeddings
    where len([x for x in embedding if isfinite(x)]) = len(embedding)
),
scores as (
    select asked.vec_id as query_id, other.vec_id, list_inner_product(asked.vector, other.vector)::bigint as score
    from vectors asked
    join vectors other on other.vec_id != asked.vec_id
    where asked.vec_id % 100 = 0
)
select query_id, row_number() over (partition by query_id order by score desc, vec_id)::int as rank, vec_id, score
from scores
qualify rank <= 10
"""

REPEATED_PASSAGES_SQL = """
with texts as (select doc_id, encode(coalesce(text, '')) as bytes from documents),
windows as (select doc_id, bytes, unnest(range(octet_length(bytes) - 199)) as start from texts),
repeated as (
    select doc_id, start from windows qualify count(*) over (partition by bytes[start + 1 : start + 200]) > 1
),
steps as (
    select *, lag(start + 200) over (partition by doc_id order by start) as covered,
        max(start + 200) over (partition by doc_id) as last_end
    from repeated
),
cuts as (
    select doc_id, last_end, count(*) as n_spans,
        string_agg(hex(bytes[coalesce(covered, 0) + 1 : start]), '' order by start) as before_spans
    from steps join texts using (doc_id)
    where covered is null or start > covered
    group by all
),
remainders as (
    select doc_id, octet_length(bytes) as n_bytes, coalesce(n_spans, 0) as n_spans,
        unhex(coalesce(before_spans, '')) || bytes[coalesce(last_end, 0) + 1 : octet_length(bytes)] as kept
    from texts left join cuts using (doc_id)
)
select doc_id, n_bytes, n_bytes - octet_length(kept) as n_removed, n_spans, sha256(kept) as kept_sha256
from remainders
"""
