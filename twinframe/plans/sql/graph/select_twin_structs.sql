SELECT dt.twin_id, relationship_id, dt.model AS dt_model, dt.name AS dt_name,
       dt.v['/$metadata/name/lastUpdateTime'].instant AS dt_name_updated, room.twin_id AS room_id,
       room.model AS room_model, room.name AS room_name, room.v['/area'].number AS room_area
FROM resolved_links AS l
JOIN twins AS dt ON dt.twin_id = source_id JOIN twins AS room ON room.twin_id = target_id
WHERE l.name = 'locatedIn'
