SELECT record_id,
       v['/dt/data/pressure'].text AS pressure, v['/dt/data/pressure'].number AS pressure__1,
       v['/dt/data/calibrated'].instant AS calibrated,
       v['/dt/data/calibrated'].text AS calibrated__1,
       v['/dt/data/calibrated'].flag AS calibrated__2,
       v['/dt/battery'].number AS battery, v['/dt/battery/level'].number AS battery__1_level
FROM reading_records LEFT JOIN reading_docs ON id = record_id
