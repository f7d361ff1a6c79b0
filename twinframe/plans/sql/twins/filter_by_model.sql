SELECT twin_id, name, v['/serial'].text AS serial, v['/installed'].instant AS installed,
       v['/online'].flag AS online, v['/interval'].text AS poll_interval
FROM twins
WHERE model = 'dtmi:example:estate:ClimateSensor;1'
