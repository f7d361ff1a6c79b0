SELECT path, kind, count(*) AS n_twins, count(DISTINCT model) AS n_models,
       min(model) AS first_model,
       (SELECT count(*) FROM twins) - count(*) AS n_lacking
FROM twin_properties
WHERE is_field
GROUP BY path, kind
