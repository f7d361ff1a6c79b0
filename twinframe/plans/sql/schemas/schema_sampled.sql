SELECT path, kind, (row_number() OVER (PARTITION BY path ORDER BY min(id)) - 1)::INTEGER AS sibling,
       count(*) AS n_sampled
FROM reading_values
WHERE is_field AND id IN (SELECT id FROM reading_readable ORDER BY id LIMIT 30)
GROUP BY path, kind
