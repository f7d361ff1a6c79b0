SELECT twin_id, observed_at, id AS record_id, temperature, co2
FROM timed_readings
QUALIFY id = max(id) OVER (PARTITION BY twin_id, observed_at)
