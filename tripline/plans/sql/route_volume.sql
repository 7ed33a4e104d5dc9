SELECT pu_location_id, do_location_id, count(*) AS trips FROM clean_trips GROUP BY ALL
