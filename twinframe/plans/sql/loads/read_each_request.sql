WITH sampled AS (
    SELECT scan_id, id FROM items LEFT JOIN valid_limits USING (scan_id)
    QUALIFY row_number() OVER (PARTITION BY scan_id ORDER BY id) <= coalesce(valid_limit, 30)
),
fields AS (SELECT DISTINCT scan_id, path, kind, is_field FROM sampled JOIN item_values USING (id)),
cells AS (
    SELECT scan_id, count(*) AS filled
    FROM items JOIN item_values AS found USING (id) JOIN fields AS f USING (scan_id, path)
    WHERE is_scalar AND (f.kind = found.kind OR f.kind = 'string' AND text IS NOT NULL)
    GROUP BY scan_id
)
SELECT scan_id,
       CASE WHEN scan_complete IS NOT TRUE THEN 'incomplete'
            WHEN scan_records = 0 THEN 'empty'
            WHEN NOT supported THEN 'unsupported'
            ELSE 'loaded' END AS outcome,
       CASE WHEN outcome = 'loaded' THEN scan_records END AS n_records,
       CASE WHEN outcome = 'loaded' THEN coalesce(width, 0) END AS n_fields,
       CASE WHEN outcome = 'loaded' THEN coalesce(filled, 0) END AS n_cells
FROM scan_requests
LEFT JOIN scans USING (scan_id)
LEFT JOIN cells USING (scan_id)
LEFT JOIN (
    SELECT scan_id, count(*) AS width, bool_and(is_field) AS supported FROM fields GROUP BY ALL
) USING (scan_id)
