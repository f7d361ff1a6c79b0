WITH RECURSIVE arcs AS (
    SELECT source_id, target_id FROM resolved_links
    UNION
    SELECT target_id, source_id FROM resolved_links
),
least_ids(twin_id, component_id) USING KEY (twin_id) AS (
    SELECT twin_id, twin_id FROM twins
    UNION ALL
    SELECT target_id, min(changed.component_id)
    FROM least_ids AS changed
    JOIN arcs ON source_id = changed.twin_id
    JOIN recurring.least_ids AS known ON known.twin_id = target_id
    WHERE changed.component_id < known.component_id
    GROUP BY target_id
)
SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size FROM least_ids
