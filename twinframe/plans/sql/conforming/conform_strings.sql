SELECT record_id, v['/name'].text AS name, v['/Name'].text AS capital_name,
       v['/serial'].text AS serial, v['/installed'].text AS installed, v['/notes'].text AS notes
FROM twin_records LEFT JOIN twin_docs ON id = record_id
