SELECT there.name, there.source_id AS twin_id, min(there.target_id) AS group_id,
       count(*) AS group_size
FROM routes AS there
JOIN routes AS back
    ON back.name = there.name
    AND back.source_id = there.target_id AND back.target_id = there.source_id
GROUP BY ALL
