SELECT record_id, v['/at'].instant AS observed_at, v['/dt/data/calibrated'].instant AS calibrated_at
FROM reading_records LEFT JOIN reading_docs ON id = record_id
