WITH gaps AS (
    SELECT twin_id, observed_at,
           observed_at > lag(observed_at) OVER (PARTITION BY twin_id ORDER BY observed_at)
                         + INTERVAL 30 MINUTES AS after_gap
    FROM timed_readings
)
SELECT twin_id, min(observed_at) AS session_start, max(observed_at) AS session_end,
       count(*) AS n_readings
FROM (
    SELECT *,
           count(*) FILTER (WHERE after_gap) OVER (PARTITION BY twin_id ORDER BY observed_at) AS n
    FROM gaps
)
GROUP BY twin_id, n
