SELECT id AS record_id, twin_id, verdict,
       if(verdict = 'accepted', observed_at, NULL) AS observed_at,
       if(verdict = 'accepted', temperature, NULL) AS temperature,
       if(verdict = 'accepted', co2, NULL) AS co2,
       if(verdict = 'accepted', v['/dt/data/humidity'].number, NULL) AS humidity
FROM (
    SELECT *,
           CASE WHEN NOT is_readable THEN 'unreadable'
                WHEN twin_id IS NULL OR twin_id IS DISTINCT FROM v['/$dtId'].text THEN 'bad_id'
                WHEN observed_at IS NULL THEN 'bad_time'
                WHEN v['/dt/data'].kind IS DISTINCT FROM 'object' THEN 'no_data'
                WHEN v['/dt/data/temperature'].kind NOT IN ('double', 'null')
                  OR v['/dt/data/co2'].kind NOT IN ('double', 'null')
                  OR v['/dt/data/humidity'].kind NOT IN ('double', 'null') THEN 'bad_value'
                ELSE 'accepted' END AS verdict
    FROM readings
)
