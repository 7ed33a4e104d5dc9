SELECT * EXCLUDE (source_file), min(source_file) AS source_file, count(*) AS copies
FROM clean_trips GROUP BY ALL
