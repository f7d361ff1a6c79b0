SELECT scan_id, page_no, fetch_id, n_records,
       (sum(n_records) OVER (PARTITION BY scan_id ORDER BY page_no) - n_records)::BIGINT
           AS record_offset,
       chain_state, next_token IS NULL AS is_last, scan_complete
FROM scan_pages JOIN scans USING (scan_id)
