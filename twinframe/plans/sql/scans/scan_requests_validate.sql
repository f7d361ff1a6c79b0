WITH given AS (
    SELECT scan_id, o, valid_limit,
           trim(regexp_replace(o['query'], '[[:space:]]+', ' ', 'g'), ' ') AS query,
           [name FOR name IN ['tenantId', 'clientId', 'clientSecret', 'endpoint', 'query']
            IF o[lower(name)] IS NULL] AS missing
    FROM scan_requests
    LEFT JOIN (SELECT scan_id, map_from_entries(list((name, value))) AS o FROM options GROUP BY ALL)
        USING (scan_id)
    LEFT JOIN valid_limits USING (scan_id)
)
SELECT scan_id,
       CASE WHEN missing <> [] THEN 'missing'
            WHEN NOT regexp_full_match(
                o['endpoint'], 'https://([[:alnum:]-]+\.)+[[:alnum:]-]+(:\d+)?(/[^[:space:]]*)?')
                THEN 'endpoint'
            WHEN query = '' THEN 'query_empty'
            WHEN query NOT ILIKE 'select%' THEN 'query_start'
            WHEN NOT regexp_matches(lower(query), 'from twins|from relationships') THEN 'query_from'
            WHEN o['limit'] IS NOT NULL AND valid_limit IS NULL THEN 'limit'
            ELSE 'ok' END AS verdict,
       nullif(array_to_string(missing, ', '), '') AS missing_options,
       CASE WHEN verdict = 'ok' THEN query END AS clean_query,
       CASE WHEN verdict = 'ok' THEN coalesce(valid_limit, 30) END AS sample_limit
FROM given
