SELECT twin_id, id AS record_id, etag, model, name, first_export, export_no AS last_export,
       export_no < (SELECT max(export_no) FROM twin_records) AS is_gone
FROM twins
JOIN (SELECT twin_id, min(export_no) AS first_export FROM all_twins GROUP BY ALL) USING (twin_id)
