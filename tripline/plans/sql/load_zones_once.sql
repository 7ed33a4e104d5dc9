SELECT location_id, borough, zone, service_zone FROM zones WHERE (SELECT ok FROM zone_ok)
