SELECT f.fetch_id, scan_id, page_no, f.status, f.reason,
       CASE WHEN f.status IS NULL THEN 'no_answer'
            WHEN f.status <> 200 THEN 'status'
            WHEN NOT f.is_readable THEN 'unreadable'
            WHEN f.value_kind IS NULL THEN 'no_value'
            ELSE 'value_not_array' END AS cause,
       coalesce(p.fetch_id > f.fetch_id, false) AS recovered
FROM fetches AS f LEFT JOIN scan_pages AS p USING (scan_id, page_no)
WHERE NOT f.is_good
