SELECT scan_id, page_no, pos, v['/$dtId'].text AS twin_id, v['/dt/name'].text AS name,
       v['/dt/area'].number AS area, v['/dt/bookable'].flag AS bookable,
       v['/dt/floor'].number AS floor_number, v['/dt/floor'].text AS floor_text,
       v['/dt/$metadata/$model'].text AS model,
       v['/dt/$metadata/name/lastUpdateTime'].instant AS name_updated,
       v['/parent'].kind IS NOT DISTINCT FROM 'object' AS has_parent,
       v['/parent/$dtId'].text AS parent_id
FROM items
WHERE dataset = 'placements' AND scan_complete
