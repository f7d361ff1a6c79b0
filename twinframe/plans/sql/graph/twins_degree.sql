WITH ends AS (
    SELECT source_id AS twin_id, target_id AS other_id, true AS outgoing FROM resolved_links
    UNION ALL
    SELECT target_id, source_id, false FROM resolved_links
)
SELECT twin_id, model, count(*) FILTER (WHERE outgoing) AS n_out,
       count(*) FILTER (WHERE NOT outgoing) AS n_in,
       count(DISTINCT nullif(other_id, twin_id)) AS n_neighbours
FROM twins LEFT JOIN ends USING (twin_id)
GROUP BY twin_id, model
