SELECT id AS record_id, (row_number() OVER (ORDER BY id))::INTEGER AS row_no, twin_id, fetched_at,
       observed_at, temperature
FROM readings
QUALIFY row_no <= 30
