SELECT fetched_at::DATE AS fetch_day, dataset, count(*) AS n_fetches,
       count(*) FILTER (WHERE is_good) AS n_good,
       count(*) FILTER (WHERE status = 429) AS n_throttled,
       count(*) FILTER (WHERE fetch_id > first_try) AS n_retries,
       coalesce(sum(n_records), 0)::BIGINT AS n_records,
       coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes
FROM (SELECT *, min(fetch_id) OVER (PARTITION BY scan_id, page_no) AS first_try FROM fetches)
LEFT JOIN scan_requests USING (scan_id)
GROUP BY ALL
