SELECT s.model AS source_model, l.name, t.model AS target_model, count(*) AS n_links,
       count(DISTINCT source_id) AS n_sources, count(DISTINCT target_id) AS n_targets,
       list_max(map_values(histogram(source_id)))::BIGINT AS max_per_source,
       list_max(map_values(histogram(target_id)))::BIGINT AS max_per_target
FROM resolved_links AS l
JOIN twins AS s ON s.twin_id = source_id JOIN twins AS t ON t.twin_id = target_id
GROUP BY ALL
