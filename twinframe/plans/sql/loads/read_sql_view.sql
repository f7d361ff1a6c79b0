SELECT v['/$dtId'].text AS twin_id, count(*) OVER (PARTITION BY twin_id) AS n_records,
       v['/name'].text AS name, v['/area'].number AS area, v['/bookable'].flag AS bookable,
       v['/nameUpdated'].instant AS name_updated
FROM items
WHERE dataset = 'directory' AND scan_complete AND twin_id IS NOT NULL
QUALIFY id = max(id) OVER (PARTITION BY twin_id)
