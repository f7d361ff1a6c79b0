SELECT fed.twin_id, fed.model, count(*) AS n_faults, min(hops) AS hops,
       first(source_id ORDER BY hops, source_id) AS nearest_fault
FROM routes
JOIN twins AS fault ON fault.twin_id = source_id JOIN twins AS fed ON fed.twin_id = target_id
WHERE routes.name = 'feeds' AND fault.v['/state'].text = 'fault' AND source_id <> target_id
GROUP BY ALL
