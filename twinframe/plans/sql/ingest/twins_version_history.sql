WITH starts AS (
    SELECT *, row_number() OVER exports AS place, count(*) OVER (PARTITION BY twin_id) AS n_all
    FROM exported_twins
    WINDOW exports AS (PARTITION BY twin_id ORDER BY export_no)
    QUALIFY place = 1 OR etag IS DISTINCT FROM lag(etag) OVER exports
)
SELECT twin_id, (row_number() OVER versions)::INTEGER AS version_no, etag, model, name,
       fetched_at AS valid_from, lead(fetched_at) OVER versions AS valid_to,
       coalesce(lead(place) OVER versions, n_all + 1) - place AS n_exports
FROM starts
WINDOW versions AS (PARTITION BY twin_id ORDER BY export_no)
