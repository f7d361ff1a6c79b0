SELECT source_id, relationship_id, id AS record_id, target_id, name, v['/medium'].text AS medium,
       v['/share'].number AS share, v['/since'].instant AS since
FROM links
