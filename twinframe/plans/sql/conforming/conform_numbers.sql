SELECT record_id, v['/area'].number AS area, v['/capacity'].number AS capacity,
       v['/floor'].number AS floor_number, v['/serial'].number AS serial_number,
       v['/total'].number AS total
FROM twin_records LEFT JOIN twin_docs ON id = record_id
