"""DuckDB reference implementations of the corpus queries expressible in SQL, used by the tests to verify results."""

from __future__ import annotations

WARC_ROUND_TRIP = """WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string(list_transform(
           regexp_extract_all(unhex(sha1(payload))::BIT::VARCHAR, '.{5}'),
           lambda bits: 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits)::INT + 1]), '') AS payload_digest,
       if(page_id = original, 'response', 'revisit') AS record_type, nullif(original, page_id) AS refers_to
FROM payloads"""

NEAREST_EMBEDDINGS = """WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id % 100 = 0 AND q.vec_id <> v.vec_id
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 10"""


def _shingles_sql(table: str, key: str) -> str:
    return rf"""SELECT DISTINCT {key}, unnest(
        list_transform(range(1, len(words) - 3), lambda i: array_to_string(words[i : i + 4], ' '))) AS shingle
    FROM (SELECT {key}, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words FROM {table})"""


BENCHMARK_LEAKS = f"""WITH items AS (
    SELECT *, (count(*) OVER (PARTITION BY item_id))::INT AS item_shingles FROM ({_shingles_sql("benchmark", "item_id")})
)
SELECT doc_id, item_id, count(*)::INT AS shared_shingles, item_shingles, count(*) / item_shingles AS containment
FROM ({_shingles_sql("documents", "doc_id")}) JOIN items USING (shingle)
GROUP BY doc_id, item_id, item_shingles HAVING containment >= 0.8"""
