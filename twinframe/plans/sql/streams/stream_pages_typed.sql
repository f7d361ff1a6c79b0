SELECT scan_id, page_no, pos, fetch_id,
       v['/$dtId'].text AS twin_id, v['/at'].instant AS observed_at,
       v['/dt/data/temperature'].number AS temperature, v['/dt/data/co2'].number AS co2
FROM items
WHERE dataset = 'readings'
