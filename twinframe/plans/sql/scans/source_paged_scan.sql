WITH RECURSIVE answers AS (
    SELECT * FROM fetches
    QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY scan_id, request_token)
),
requests AS (
    SELECT DISTINCT scan_id, []::VARCHAR[] AS sent FROM fetches
    UNION ALL
    SELECT r.scan_id, list_append(sent, next_token)
    FROM requests AS r
    JOIN answers AS a ON a.scan_id = r.scan_id AND request_token IS NOT DISTINCT FROM sent[-1]
    WHERE is_good AND next_token IS NOT NULL AND NOT list_contains(sent, next_token)
)
SELECT r.scan_id, len(sent)::INTEGER AS step, sent[-1] AS request_token, fetch_id, n_records,
       CASE WHEN fetch_id IS NULL THEN 'unanswered'
            WHEN NOT is_good THEN 'failed'
            WHEN next_token IS NULL THEN 'last'
            WHEN list_contains(sent, next_token) THEN 'loop'
            ELSE 'more' END AS outcome
FROM requests AS r
LEFT JOIN answers AS a ON a.scan_id = r.scan_id AND a.request_token IS NOT DISTINCT FROM sent[-1]
