SELECT lease.source_id AS tenant_id, report.target_id AS gateway_id,
       count(DISTINCT place.target_id) AS n_rooms, count(DISTINCT place.source_id) AS n_devices,
       v['/online'].flag AS gateway_online
FROM resolved_links AS lease
JOIN resolved_links AS place ON place.target_id = lease.target_id
JOIN resolved_links AS report ON report.source_id = place.source_id
JOIN twins ON twin_id = report.target_id
WHERE lease.name = 'leases' AND place.name = 'locatedIn' AND report.name = 'reportsTo'
GROUP BY ALL
