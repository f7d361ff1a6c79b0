WITH sizes AS (SELECT unnest([1, 10, 30, 100]) AS sample_size),
fields AS (
    SELECT DISTINCT sample_size, path, kind
    FROM (SELECT id, row_number() OVER (ORDER BY id) AS place FROM reading_readable)
    JOIN sizes ON place <= sample_size JOIN reading_values USING (id)
    WHERE is_field
),
lost AS (
    SELECT s.sample_size, id
    FROM (
        SELECT *, unnest([1, 10, 30, 100]) AS sample_size FROM reading_values WHERE is_scalar
    ) AS s
    ANTI JOIN fields AS f ON f.sample_size = s.sample_size AND f.path = s.path
        AND (f.kind = s.kind OR f.kind = 'string' AND s.kind = 'timestamp')
)
SELECT sample_size,
       (SELECT count(*) FROM fields WHERE sample_size = s.sample_size) AS n_fields,
       (SELECT count(*) FROM reading_values WHERE is_scalar) AS n_values,
       (SELECT count(*) FROM lost WHERE sample_size = s.sample_size) AS n_lost,
       (SELECT count(DISTINCT id) FROM lost WHERE sample_size = s.sample_size) AS n_records_hit
FROM sizes AS s
