SELECT t.*, pz.borough AS pu_borough, pz.zone AS pu_zone, dz.borough AS do_borough, dz.zone AS do_zone
FROM clean_trips t
JOIN zones pz ON pz.location_id = t.pu_location_id
JOIN zones dz ON dz.location_id = t.do_location_id
