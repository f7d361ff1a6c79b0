SELECT scan_id, n_fetches, coalesce(n_pages, 0) AS n_pages, coalesce(scan_records, 0) AS n_records,
       last_fetched_at,
       CASE WHEN scan_complete THEN 'complete' WHEN ends_well THEN 'open' ELSE 'failed' END
           AS scan_state
FROM (
    SELECT scan_id, count(*) AS n_fetches, max(fetched_at) AS last_fetched_at,
           arg_max(is_good, fetch_id) AS ends_well
    FROM fetches GROUP BY scan_id
)
LEFT JOIN scans USING (scan_id)
