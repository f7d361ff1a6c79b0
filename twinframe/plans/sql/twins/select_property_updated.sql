SELECT twin_id, key AS property, v[path || '/lastUpdateTime'].instant AS updated_at
FROM twins JOIN twin_values USING (id)
WHERE parent = '/$metadata' AND NOT starts_with(key, '$')
