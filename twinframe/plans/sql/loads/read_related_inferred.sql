WITH found AS (
    SELECT twin_id, relationship_id, twin_values.*
    FROM resolved_links AS l JOIN twins ON twin_id = source_id JOIN twin_values USING (id)
    WHERE l.name = 'isPartOf' AND target_id = 'building-main'
),
fields AS (
    SELECT path, kind, row_number() OVER (PARTITION BY path ORDER BY min(twin_id)) - 1 AS sibling
    FROM found WHERE is_field GROUP BY path, kind
)
SELECT twin_id, relationship_id, path, f.kind, sibling::INTEGER AS sibling,
       number AS num_value, flag AS bool_value,
       if(f.kind = 'timestamp', instant, NULL) AS time_value,
       if(f.kind = 'string', text, NULL) AS text_value
FROM found JOIN fields AS f USING (path)
WHERE is_scalar AND (f.kind = found.kind OR f.kind = 'string' AND text IS NOT NULL)
