SELECT scan_id, v['/$dtId'].text AS twin_id, count(*) AS n_records,
       min(page_no) AS first_page, max(page_no) AS last_page
FROM items
WHERE dataset IN ('twins', 'directory') AND twin_id IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
