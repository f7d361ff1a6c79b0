SELECT record_id, v['/$dtId'].text AS dt_id, observed_at, temperature, co2,
       v['/dt/data/humidity'].number AS humidity, v['/dt/data/people'].number AS people
FROM reading_records JOIN readings ON id = record_id
