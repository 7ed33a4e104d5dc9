-- Only raw_all holds both deliveries; raw_trips has the first alone.
SELECT * FROM (
  SELECT * EXCLUDE (delivery), count(*) FILTER (WHERE delivery = 1) AS copies_before, count(*) FILTER (WHERE delivery = 2) AS copies_after
  FROM raw_all
  WHERE source_file IN (SELECT source_file FROM landed_files GROUP BY 1 HAVING bool_or(delivery = 1) AND bool_or(delivery = 2))
  GROUP BY ALL
) WHERE copies_before <> copies_after
