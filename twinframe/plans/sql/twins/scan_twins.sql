SELECT twin_id, id AS record_id, export_no, etag, model, name,
       len([p FOR p IN map_keys(v) IF regexp_full_match(p, '/([^$/][^/]*)?')])::INTEGER
           AS n_properties
FROM twins
