SELECT model, count(DISTINCT twin_id) AS n_twins, count(*) AS n_values,
       count(DISTINCT path) AS n_paths, max(instant) AS newest_time
FROM twins JOIN twin_values USING (id)
WHERE is_scalar
GROUP BY model
