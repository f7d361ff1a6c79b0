WITH spellings AS (
    SELECT id, translate(trim(id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS plain
    FROM (SELECT twin_id AS id FROM twins UNION SELECT target_id FROM links)
),
suggestions AS (
    SELECT asked.id AS target_id, min(twin_id) AS suggested_target
    FROM spellings AS asked JOIN spellings AS known USING (plain) JOIN twins ON twin_id = known.id
    WHERE asked.id NOT IN (SELECT twin_id FROM twins)
    GROUP BY asked.id
)
SELECT source_id, relationship_id, l.name, target_id,
       CASE WHEN t.id IS NOT NULL THEN 'source' WHEN s.id IS NOT NULL THEN 'target' ELSE 'both' END
           AS missing_end,
       suggested_target
FROM links AS l
LEFT JOIN twins AS s ON s.twin_id = source_id
LEFT JOIN twins AS t ON t.twin_id = target_id
LEFT JOIN suggestions USING (target_id)
WHERE s.id IS NULL OR t.id IS NULL
