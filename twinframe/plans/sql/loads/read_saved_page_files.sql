SELECT scan_id, page_no, pos, v['/$sourceId'].text AS source_id,
       v['/$relationshipId'].text AS relationship_id, v['/$targetId'].text AS target_id,
       v['/$relationshipName'].text AS name, v['/share'].number AS share
FROM items
WHERE dataset = 'relationships'
