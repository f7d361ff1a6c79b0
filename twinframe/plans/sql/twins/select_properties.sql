SELECT twin_id, name, v['/address/town'].text AS town, v['/address/geo/lat'].number AS latitude,
       v['/installed'].instant AS installed, v['/online'].flag AS online,
       v['/flow kg~1h'].number AS mass_flow, v['/pm2.5'].flag AS measures_dust
FROM twins
