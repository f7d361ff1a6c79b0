WITH sightings AS (
    SELECT source_id, fetched_at AS seen_at, arg_max(target_id, id) AS room_id
    FROM all_links WHERE name = 'locatedIn' AND target_id IS NOT NULL
    GROUP BY ALL
)
SELECT id AS record_id, twin_id, observed_at, room_id, seen_at
FROM timed_readings ASOF LEFT JOIN sightings ON twin_id = source_id AND observed_at >= seen_at
