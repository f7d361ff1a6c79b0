WITH marked AS (
    SELECT *, bool_and(chain_state = 'ok') OVER (PARTITION BY scan_id ORDER BY page_no) AS kept
    FROM scan_pages
)
SELECT scan_id,
       count(*) FILTER (WHERE kept) AS n_pages_kept,
       coalesce(sum(n_records) FILTER (WHERE kept), 0)::BIGINT AS n_records_kept,
       arg_max_null(next_token, page_no) FILTER (WHERE kept) AS resume_token,
       count(*) FILTER (WHERE NOT kept) AS n_pages_dropped
FROM (SELECT scan_id FROM scan_requests UNION SELECT scan_id FROM result_pages)
LEFT JOIN marked USING (scan_id)
GROUP BY scan_id
HAVING count(*) FILTER (WHERE kept AND next_token IS NULL) = 0
