SELECT source_id AS twin_id, target_id AS ancestor_id, hops, model AS ancestor_model
FROM routes JOIN twins ON twins.twin_id = target_id
WHERE routes.name = 'isPartOf' AND source_id <> target_id
