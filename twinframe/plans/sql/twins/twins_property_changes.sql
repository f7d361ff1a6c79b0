WITH pairs AS (
    SELECT twin_id, export_no, id AS new_id,
           lag(id) OVER (PARTITION BY twin_id ORDER BY export_no) AS old_id
    FROM exported_twins QUALIFY old_id IS NOT NULL
)
SELECT twin_id, export_no, path,
       CASE WHEN o.kind IS NULL THEN 'added'
            WHEN n.kind IS NULL THEN 'removed'
            WHEN o.kind <> n.kind THEN 'retyped'
            ELSE 'changed' END AS change_type,
       o.kind AS old_kind, n.kind AS new_kind
FROM (SELECT * FROM pairs JOIN twin_values ON id = old_id WHERE is_property) AS o
FULL JOIN (SELECT * FROM pairs JOIN twin_values ON id = new_id WHERE is_property) AS n
    USING (twin_id, export_no, path)
WHERE o.kind IS DISTINCT FROM n.kind
   OR coalesce(o.number <> n.number, o.flag <> n.flag, o.instant <> n.instant, o.text <> n.text)
