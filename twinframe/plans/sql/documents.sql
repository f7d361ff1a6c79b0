-- The readable texts. DuckDB tolerates NaN, trailing commas and repeated keys; this does not.
${source}_objects AS MATERIALIZED (
    SELECT id, text
    FROM ${source}_texts
    WHERE json_valid(text)
      AND regexp_matches(text, '^\s*\{')
      AND NOT regexp_matches(
          regexp_replace(text, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]')
),
${source}_readable AS MATERIALIZED (
    SELECT id, text::JSON AS raw
    FROM ${source}_objects
    ANTI JOIN (
        SELECT o.id
        FROM ${source}_objects AS o, json_tree(o.text) AS node
        GROUP BY o.id, node.parent, node.key
        HAVING count(*) > 1
    ) USING (id)
),
${source}_walk AS (
    SELECT id, '' AS path, '' AS parent, '' AS key, raw FROM ${source}_readable
    UNION ALL
    SELECT id, path || '/' || replace(replace(key, '~', '~0'), '/', '~1'), path, key, raw
    FROM (
        SELECT id, path, unnest(json_keys(raw)) AS key, unnest(json_extract(raw, '$.*')) AS raw
        FROM ${source}_walk
        WHERE json_type(raw) = 'OBJECT'
    )
),
-- One row per key at any depth, with its kind and its strict reads.
${source}_values AS MATERIALIZED (
    SELECT id, path, parent, key, raw, text,
           CASE WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN raw::VARCHAR::DOUBLE
           END AS number,
           CASE WHEN type = 'BOOLEAN' THEN raw::VARCHAR = 'true' END AS flag,
           CASE WHEN shift <= INTERVAL 18 HOURS THEN local_time - if(iso.sign = '-', -shift, shift)
           END AS instant,
           CASE WHEN number IS NOT NULL THEN 'double'
                WHEN instant IS NOT NULL THEN 'timestamp'
                WHEN text IS NOT NULL THEN 'string'
                ELSE lower(type) END AS kind,
           kind NOT IN ('array', 'null') AS is_field,
           kind NOT IN ('array', 'null', 'object') AS is_scalar,
           NOT starts_with(path, '/$') AS is_property
    FROM (
        SELECT *,
               try_cast(iso.date || ' ' || iso.minute
                        || coalesce(nullif(iso.second[:10], ''), ':00') AS TIMESTAMP) AS local_time,
               coalesce(try_cast((iso.shift || ':00')[:8] AS INTERVAL), INTERVAL 0 HOURS) AS shift
        FROM (
            SELECT *,
                   json_type(raw) AS type,
                   CASE WHEN type = 'VARCHAR' THEN raw ->> '$' END AS text,
                   regexp_extract(
                       text,
                       '^(\d{4}-\d\d-\d\d)[Tt]((?:[01]\d|2[0-3]):\d\d)(:[0-5]\d(?:\.\d{1,9})?)?'
                       || '(?:(?:[Zz]|([+-])(\d\d:[0-5]\d(?::[0-5]\d)?))(?:\[[^\]]+\])?)?\z',
                       ['date', 'minute', 'second', 'sign', 'shift']) AS iso
            FROM ${source}_walk
            WHERE path <> ''
        )
    )
),
-- One row per readable text, in which v['/area'].number is the strict read of a number.
${source}_docs AS (
    SELECT id, map_from_entries(list((path, struct_pack(kind, number, flag, instant, text)))
                                FILTER (WHERE path IS NOT NULL)) AS v
    FROM ${source}_readable LEFT JOIN ${source}_values USING (id)
    GROUP BY id
)
