WITH exports AS (
    SELECT export_no, lag(export_no) OVER (ORDER BY export_no) AS previous
    FROM (SELECT DISTINCT export_no FROM relationship_records)
),
carried AS (
    SELECT l.* REPLACE (e.export_no AS export_no)
    FROM exported_links AS l JOIN exports AS e ON e.previous = l.export_no
)
SELECT export_no, source_id, relationship_id,
       CASE WHEN o.id IS NULL THEN 'insert' WHEN n.id IS NULL THEN 'delete' ELSE 'update' END
           AS action,
       o.target_id AS old_target, n.target_id AS new_target
FROM carried AS o FULL JOIN exported_links AS n USING (export_no, source_id, relationship_id)
WHERE action <> 'update'
   OR o.target_id IS DISTINCT FROM n.target_id
   OR o.name IS DISTINCT FROM n.name
   OR o.v['/$etag'].text IS DISTINCT FROM n.v['/$etag'].text
