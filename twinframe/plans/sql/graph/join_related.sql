SELECT source_id, relationship_id, target_id, s.model AS source_model, s.name AS source_name,
       t.model AS target_model, t.name AS target_name
FROM resolved_links AS l
JOIN twins AS s ON s.twin_id = source_id JOIN twins AS t ON t.twin_id = target_id
WHERE l.name = 'isPartOf'
