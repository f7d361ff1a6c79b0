WITH updates AS (
    SELECT twin_id, key AS last_property, v[path || '/lastUpdateTime'].instant AS last_update
    FROM twins JOIN twin_values USING (id)
    WHERE parent = '/$metadata' AND NOT starts_with(key, '$') AND last_update IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY twin_id ORDER BY last_update DESC, key) = 1
)
SELECT twin_id, model, last_update, last_property,
       CASE WHEN last_update IS NULL THEN 'unknown'
            WHEN last_update < fetched_at - INTERVAL 90 DAYS THEN 'stale'
            ELSE 'fresh' END AS freshness
FROM twins LEFT JOIN updates USING (twin_id)
