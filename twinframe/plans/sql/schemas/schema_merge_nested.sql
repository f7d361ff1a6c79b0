SELECT path, kind, parent AS parent_path, key AS field_key,
       (len(string_split(path, '/')) - 1)::INTEGER AS depth,
       (row_number() OVER (PARTITION BY parent ORDER BY first_record_id, key) - 1)::INTEGER
           AS ordinal,
       if(kind = 'object', coalesce(n_inside, 0), 0) AS n_children
FROM twin_census
LEFT JOIN (
    SELECT parent AS path, count(*) AS n_inside FROM twin_census WHERE is_field GROUP BY parent
) USING (path)
WHERE is_field
