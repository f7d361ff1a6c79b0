WITH found AS (
    SELECT fetched_at::DATE AS day, reading_values.* FROM readings JOIN reading_values USING (id)
),
fields AS (
    SELECT path, kind, min(day) AS added_on,
           (row_number() OVER (PARTITION BY path ORDER BY min((day, id))) - 1)::INTEGER AS sibling
    FROM found WHERE is_field GROUP BY path, kind
)
SELECT path, f.kind, added_on, sibling, count(*) AS n_filled
FROM found JOIN fields AS f USING (path)
WHERE is_scalar AND day >= added_on
  AND (f.kind = found.kind OR f.kind = 'string' AND text IS NOT NULL)
GROUP BY ALL
