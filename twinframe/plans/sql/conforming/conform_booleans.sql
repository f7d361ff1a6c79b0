SELECT record_id, v['/alarm'].flag AS alarm, v['/dt/data/occupied'].flag AS occupied,
       v['/dt/data/calibrated'].flag AS calibrated
FROM reading_records LEFT JOIN reading_docs ON id = record_id
