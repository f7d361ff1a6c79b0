WITH pairs AS (
    SELECT model AS new_model,
           lag(model) OVER (PARTITION BY regexp_replace(model, '\d+$', '')
                            ORDER BY regexp_extract(model, '\d+$')::INTEGER, model) AS old_model
    FROM (SELECT DISTINCT model FROM twins WHERE regexp_matches(model, ';\d{1,9}$'))
    QUALIFY old_model IS NOT NULL
),
held AS (
    SELECT model, path, string_agg(DISTINCT kind, ',' ORDER BY kind) AS kinds
    FROM twin_properties WHERE is_field GROUP BY ALL
)
SELECT new_model, path, old_model,
       CASE WHEN o.kinds IS NULL THEN 'added' WHEN n.kinds IS NULL THEN 'removed' ELSE 'retyped' END
           AS change_type,
       o.kinds AS old_kinds, n.kinds AS new_kinds
FROM (SELECT * FROM pairs JOIN held ON model = old_model) AS o
FULL JOIN (SELECT * FROM pairs JOIN held ON model = new_model) AS n
    USING (new_model, old_model, path)
WHERE o.kinds IS DISTINCT FROM n.kinds
