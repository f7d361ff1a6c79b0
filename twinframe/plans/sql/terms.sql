WITH RECURSIVE

twin_texts AS (SELECT DISTINCT record_id AS id, doc AS text FROM twin_records),
${twin_documents},
all_twins AS (
    SELECT id, export_no, fetched_at AT TIME ZONE 'UTC' AS fetched_at, v,
           v['/$dtId'].text AS twin_id, v['/$etag'].text AS etag,
           v['/$metadata/$model'].text AS model, v['/name'].text AS name
    FROM (SELECT DISTINCT record_id AS id, export_no, fetched_at FROM twin_records)
    JOIN twin_docs USING (id)
),
exported_twins AS (
    SELECT * FROM all_twins WHERE twin_id IS NOT NULL
    QUALIFY id = max(id) OVER (PARTITION BY twin_id, export_no)
),
twins AS (
    SELECT * FROM exported_twins QUALIFY export_no = max(export_no) OVER (PARTITION BY twin_id)
),
twin_properties AS (
    SELECT twin_id, model, twin_values.* FROM twins JOIN twin_values USING (id) WHERE is_property
),
twin_census AS (
    SELECT path, kind, parent, key, is_field, count(*) AS n_records, min(id) AS first_record_id
    FROM twin_values GROUP BY ALL
),
covered_fields AS (
    SELECT model_id AS model, path, kind FROM model_fields
    UNION
    SELECT model_id, path, 'timestamp' FROM model_fields WHERE kind = 'string'
),

link_texts AS (SELECT DISTINCT record_id AS id, doc AS text FROM relationship_records),
${link_documents},
all_links AS (
    SELECT id, export_no, fetched_at AT TIME ZONE 'UTC' AS fetched_at, v,
           v['/$sourceId'].text AS source_id, v['/$relationshipId'].text AS relationship_id,
           v['/$targetId'].text AS target_id, v['/$relationshipName'].text AS name
    FROM (SELECT DISTINCT record_id AS id, export_no, fetched_at FROM relationship_records)
    JOIN link_docs USING (id)
),
exported_links AS (
    SELECT * FROM all_links WHERE source_id IS NOT NULL AND relationship_id IS NOT NULL
    QUALIFY id = max(id) OVER (PARTITION BY source_id, relationship_id, export_no)
),
links AS (
    SELECT * FROM exported_links
    QUALIFY export_no = max(export_no) OVER (PARTITION BY source_id, relationship_id)
),
resolved_links AS MATERIALIZED (
    SELECT source_id, relationship_id, target_id, name FROM links
    WHERE source_id IN (SELECT twin_id FROM twins) AND target_id IN (SELECT twin_id FROM twins)
),
-- Shortest routes over the links of one name, for the names that form hierarchies.
routes(name, source_id, target_id, hops) USING KEY (name, source_id, target_id) AS (
    SELECT DISTINCT name, source_id, target_id, 1 FROM resolved_links
    WHERE name IN ('isPartOf', 'feeds')
    UNION ALL
    SELECT DISTINCT r.name, r.source_id, l.target_id, r.hops + 1
    FROM routes AS r
    JOIN resolved_links AS l ON l.name = r.name AND l.source_id = r.target_id
    ANTI JOIN recurring.routes AS known
        ON known.name = r.name AND known.source_id = r.source_id AND known.target_id = l.target_id
),

reading_texts AS (SELECT DISTINCT record_id AS id, doc AS text FROM reading_records),
${reading_documents},
readings AS (
    SELECT id, twin_id, fetched_at AT TIME ZONE 'UTC' AS fetched_at, v,
           reading_docs.id IS NOT NULL AS is_readable,
           v['/at'].instant AS observed_at,
           v['/dt/data/temperature'].number AS temperature, v['/dt/data/co2'].number AS co2
    FROM (SELECT DISTINCT record_id AS id, twin_id, fetched_at FROM reading_records)
    LEFT JOIN reading_docs USING (id)
),
timed_readings AS (SELECT * FROM readings WHERE twin_id IS NOT NULL AND observed_at IS NOT NULL),

body_texts AS (SELECT DISTINCT fetch_id AS id, body AS text FROM result_pages WHERE status = 200),
${body_documents},
fetches AS MATERIALIZED (
    SELECT f.* REPLACE (fetched_at AT TIME ZONE 'UTC' AS fetched_at),
           d.id IS NOT NULL AS is_readable,
           v['/value'].kind AS value_kind,
           v['/continuationToken'].text AS next_token,
           value_kind IS NOT DISTINCT FROM 'array' AS is_good,
           CASE WHEN is_good THEN json_array_length(raw, '$.value')::BIGINT END AS n_records
    FROM (SELECT DISTINCT * FROM result_pages) AS f
    LEFT JOIN body_docs AS d ON d.id = fetch_id
    LEFT JOIN body_readable AS r ON r.id = fetch_id
),
scan_pages AS (
    SELECT *,
           CASE WHEN page_no = 0 THEN if(request_token IS NULL, 'ok', 'mismatch')
                WHEN lag(page_no) OVER scan IS DISTINCT FROM page_no - 1 THEN 'gap'
                WHEN lag(next_token) OVER scan = request_token THEN 'ok'
                ELSE 'mismatch' END AS chain_state
    FROM (
        SELECT * FROM fetches WHERE is_good
        QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY scan_id, page_no)
    )
    WINDOW scan AS (PARTITION BY scan_id ORDER BY page_no)
),
scans AS (
    SELECT scan_id, count(*) AS n_pages, sum(n_records)::BIGINT AS scan_records,
           bool_and(chain_state = 'ok') AND bool_or(next_token IS NULL) AS scan_complete
    FROM scan_pages GROUP BY scan_id
),
options AS (
    SELECT scan_id, lower(entry.name) AS name, arg_max(entry.value, place) AS value
    FROM (
        SELECT scan_id, unnest(load_options) AS entry, generate_subscripts(load_options, 1) AS place
        FROM scan_requests
    )
    WHERE entry.name IS NOT NULL AND entry.value IS NOT NULL
    GROUP BY ALL
),
valid_limits AS (
    SELECT scan_id, try_cast(value AS INTEGER) AS valid_limit FROM options
    WHERE name = 'limit' AND regexp_full_match(value, '[+-]?\d+') AND valid_limit BETWEEN 1 AND 100
),

-- Items are the records on pages. Their ids follow scan order.
item_texts AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY scan_id, page_no, pos) AS id, *
    FROM (
        SELECT scan_id, page_no, fetch_id, unnest(range(n_records))::INTEGER AS pos,
               unnest(json_extract(raw, '$.value[*]'))::VARCHAR AS text
        FROM scan_pages JOIN body_readable ON id = fetch_id
    )
),
${item_documents},
items AS (
    SELECT id, scan_id, page_no, pos, fetch_id, dataset, scan_complete, v
    FROM item_texts
    JOIN scans USING (scan_id) JOIN scan_requests USING (scan_id) LEFT JOIN item_docs USING (id)
)

