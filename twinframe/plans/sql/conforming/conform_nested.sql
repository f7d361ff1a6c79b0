SELECT record_id, v['/setpoint'].kind IS NOT DISTINCT FROM 'object' AS has_setpoint,
       v['/setpoint/value'].number AS setpoint_value, v['/setpoint/unit'].text AS setpoint_unit,
       v['/setpoint/range'].kind IS NOT DISTINCT FROM 'object' AS has_range,
       v['/setpoint/range/low'].number AS range_low, v['/setpoint/range/high'].number AS range_high
FROM twin_records LEFT JOIN twin_docs ON id = record_id
