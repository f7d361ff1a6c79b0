WITH days AS (
    SELECT fetch_day, row_number() OVER (ORDER BY fetch_day) AS day_no
    FROM (SELECT DISTINCT fetched_at::DATE AS fetch_day FROM readings WHERE is_readable)
),
shapes AS (
    SELECT day_no, path, kind, count(*) AS n_records,
           day_no = min(day_no) OVER (PARTITION BY path, kind) AS is_first
    FROM readings JOIN reading_values USING (id) JOIN days ON fetch_day = fetched_at::DATE
    GROUP BY day_no, path, kind
)
SELECT fetch_day, path, kind,
       CASE WHEN held_before THEN 'vanished' WHEN is_first THEN 'appeared' ELSE 'returned' END
           AS change_type,
       coalesce(n_records, 0) AS n_records
FROM shapes
FULL JOIN (SELECT day_no + 1 AS day_no, path, kind, true AS held_before FROM shapes)
    USING (day_no, path, kind)
JOIN days USING (day_no)
WHERE n_records IS NULL OR held_before IS NULL
