SELECT model, path, kind, count(*) AS n_twins, count(*) / n_all AS fill_rate,
       min(number) AS min_value, max(number) AS max_value
FROM twin_properties JOIN (SELECT model, count(*) AS n_all FROM twins GROUP BY model) USING (model)
GROUP BY model, path, kind, n_all
