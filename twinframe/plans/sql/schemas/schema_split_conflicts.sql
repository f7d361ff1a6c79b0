WITH conflicts AS (
    SELECT *,
           (row_number() OVER (PARTITION BY path ORDER BY first_record_id) - 1)::INTEGER AS sibling
    FROM twin_census WHERE is_field
    QUALIFY count(*) OVER (PARTITION BY path) > 1
),
free_suffixes AS (
    SELECT path, suffix, row_number() OVER (PARTITION BY path ORDER BY suffix) AS sibling
    FROM (
        SELECT path, unnest(range(1, (SELECT count(*) FROM twin_census))) AS suffix
        FROM conflicts WHERE sibling = 0
    )
    WHERE path || '__' || suffix NOT IN (SELECT path FROM twin_census)
)
SELECT path, kind, conflicts.sibling, concat_ws('__', key, suffix) AS column_name, n_records,
       first_record_id
FROM conflicts LEFT JOIN free_suffixes USING (path, sibling)
