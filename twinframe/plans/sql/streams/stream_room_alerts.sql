SELECT r.id AS record_id, twin_id, room_id, observed_at, co2, t.v['/threshold'].number AS threshold
FROM readings AS r
JOIN twins AS t USING (twin_id)
LEFT JOIN (
    SELECT source_id AS twin_id, min(target_id) AS room_id
    FROM resolved_links WHERE name = 'locatedIn' GROUP BY source_id
) USING (twin_id)
WHERE co2 > threshold
