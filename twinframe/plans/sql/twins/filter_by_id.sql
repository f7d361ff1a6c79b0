SELECT twin_id, id AS record_id, etag, model, name
FROM twins
WHERE twin_id IN ('building-main', 'room-main', 'sensor-main', 'Gateway-Main', 'no-such-twin')
