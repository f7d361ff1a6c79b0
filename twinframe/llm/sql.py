"""Equivalent DuckDB queries, over the same tables, for reports that can be expressed in SQL."""

NEAREST_NEIGHBOURS_SQL = """
    WITH usable AS (
        SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS steps
        FROM embeddings
        WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
    ), scored AS (
        SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.steps, c.steps)::BIGINT AS score
        FROM usable q JOIN usable c ON q.vec_id % 20 = 0 AND c.vec_id <> q.vec_id
    )
    SELECT query_id,
           row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
           vec_id,
           score
    FROM scored
    QUALIFY rank <= 20
"""

ARCHIVED_PAGES_SQL = """
    WITH payloads AS (
        SELECT page_id,
               strlen(coalesce(html, '')) AS payload_bytes,
               sha256(coalesce(html, '')) AS payload_digest,
               min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_page
        FROM pages
    ), decided AS (
        SELECT *, payload_bytes >= 100 AND page_id > first_page AS revisits FROM payloads
    )
    SELECT page_id,
           payload_bytes,
           payload_digest,
           if(revisits, 'revisit', 'response') AS record_type,
           if(revisits, first_page, NULL) AS refers_to
    FROM decided
"""
