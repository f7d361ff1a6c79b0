WITH declared(path, wanted) AS (
    VALUES ('/$dtId', 'string'), ('/at', 'timestamp'), ('/dt', 'object'), ('/dt/$dtId', 'string'),
           ('/dt/data', 'object'), ('/dt/data/temperature', 'double'), ('/dt/data/co2', 'double'),
           ('/dt/data/humidity', 'double'), ('/dt/data/pressure', 'string')
)
SELECT path, kind, if(wanted IS NULL, 'unknown_key', 'wrong_type') AS cause,
       count(*) AS n_records, min(id) AS first_record_id
FROM reading_values LEFT JOIN declared USING (path)
WHERE kind <> 'null' AND (wanted = kind OR wanted = 'string' AND kind = 'timestamp') IS NOT TRUE
GROUP BY ALL
