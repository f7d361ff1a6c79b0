SELECT twin_id, key AS property,
       coalesce(v['/$metadata' || path || '/lastUpdateTime'].instant, fetched_at) AS updated_at,
       id AS record_id, kind, number AS num_value, flag AS bool_value, instant AS time_value,
       if(kind = 'string', text, NULL) AS text_value
FROM all_twins JOIN twin_values USING (id)
WHERE twin_id IS NOT NULL AND parent = '' AND is_property AND is_scalar
QUALIFY row_number() OVER (PARTITION BY twin_id, key ORDER BY updated_at DESC, id DESC) = 1
