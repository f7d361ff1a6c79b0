WITH records AS (SELECT * FROM items WHERE dataset = 'readings' AND scan_complete),
fields AS (
    SELECT path, kind, row_number() OVER (PARTITION BY path ORDER BY min(id)) - 1 AS sibling
    FROM item_values
    WHERE is_field AND id IN (SELECT id FROM records ORDER BY id LIMIT 30)
    GROUP BY path, kind
)
SELECT scan_id, page_no, pos, path, f.kind, sibling::INTEGER AS sibling,
       number AS num_value, flag AS bool_value,
       if(f.kind = 'timestamp', instant, NULL) AS time_value,
       if(f.kind = 'string', text, NULL) AS text_value
FROM records JOIN item_values AS found USING (id) JOIN fields AS f USING (path)
WHERE is_scalar AND (f.kind = found.kind OR f.kind = 'string' AND text IS NOT NULL)
