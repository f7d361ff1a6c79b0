SELECT model, path, kind, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
       min(id) AS first_record_id
FROM all_twins JOIN twin_values USING (id) ANTI JOIN covered_fields USING (model, path, kind)
WHERE model IS NOT NULL AND is_property AND kind <> 'null'
GROUP BY ALL
