SELECT source_table, path, kind, count(*) AS n_records, min(id) AS first_record_id,
       bool_or(sampled) AS in_sample
FROM (
    SELECT 'twin_records' AS source_table, id, path, kind,
           id IN (SELECT id FROM twin_readable ORDER BY id LIMIT 30) AS sampled
    FROM twin_values
    UNION ALL
    SELECT 'relationship_records', id, path, kind,
           id IN (SELECT id FROM link_readable ORDER BY id LIMIT 30)
    FROM link_values
    UNION ALL
    SELECT 'reading_records', id, path, kind,
           id IN (SELECT id FROM reading_readable ORDER BY id LIMIT 30)
    FROM reading_values
)
WHERE kind IN ('array', 'null')
GROUP BY ALL
