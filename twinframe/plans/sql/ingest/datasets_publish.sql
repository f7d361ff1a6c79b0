WITH records AS (
    SELECT id, dataset, count(*) OVER (PARTITION BY dataset) AS n_rows
    FROM items WHERE scan_complete
)
SELECT dataset, path, kind,
       (row_number() OVER (PARTITION BY dataset, path ORDER BY min(id)) - 1)::INTEGER AS sibling,
       n_rows,
       if(kind = 'string', sum(count(text)) OVER (PARTITION BY dataset, path), count(*))::BIGINT
           AS n_filled
FROM records JOIN item_values USING (id)
WHERE is_field
GROUP BY dataset, path, kind, n_rows
QUALIFY kind <> 'object'
