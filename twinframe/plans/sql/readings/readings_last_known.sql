SELECT twin_id, key AS metric, number AS last_number, observed_at, id AS record_id,
       count(*) OVER (PARTITION BY twin_id, key) AS n_readings
FROM timed_readings JOIN reading_values USING (id)
WHERE parent = '/dt/data' AND kind = 'double'
QUALIFY row_number() OVER (PARTITION BY twin_id, key ORDER BY observed_at DESC, id DESC) = 1
