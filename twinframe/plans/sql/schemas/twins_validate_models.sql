WITH faults AS (
    SELECT twin_id, path,
           EXISTS (FROM model_fields AS f WHERE model_id = model AND f.path = p.path) AS declared
    FROM twin_properties AS p ANTI JOIN covered_fields USING (model, path, kind)
    WHERE kind <> 'null'
),
checked AS (
    SELECT twin_id, count(*) FILTER (WHERE NOT declared) AS n_undeclared,
           count(*) FILTER (WHERE declared) AS n_mistyped, min(path) AS first_fault
    FROM twins LEFT JOIN faults USING (twin_id)
    WHERE model IN (SELECT model_id FROM model_fields)
    GROUP BY twin_id
)
SELECT twin_id, model,
       CASE WHEN model IS NULL THEN 'no_model'
            WHEN n_mistyped IS NULL THEN 'unknown_model'
            WHEN first_fault IS NULL THEN 'valid'
            ELSE 'invalid' END AS verdict,
       n_undeclared, n_mistyped, first_fault
FROM twins LEFT JOIN checked USING (twin_id)
