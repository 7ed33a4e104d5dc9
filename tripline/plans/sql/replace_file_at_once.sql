WITH again AS (
  SELECT l.source_file FROM landed_files l
  WHERE NOT EXISTS (SELECT 1 FROM footer_errors e WHERE e.source_file = l.source_file AND e.delivery = l.delivery)
  GROUP BY l.source_file HAVING count(DISTINCT l.delivery) = 2
), stored AS (
  SELECT a.source_file, d.delivery, coalesce(c.raw_rows, 0) AS raw_rows, coalesce(c.clean_rows, 0) AS clean_rows
  FROM again a CROSS JOIN (VALUES (1), (2)) d(delivery)
  LEFT JOIN delivery_counts c ON c.source_file = a.source_file AND c.delivery = d.delivery
), moments AS (
  SELECT * FROM (VALUES ('before', 1), ('crashed', 1), ('after', 2)) m(moment, delivery)
)
SELECT source_file, layer, moment, CAST(CASE layer WHEN 'raw' THEN raw_rows ELSE clean_rows END AS BIGINT) AS stored_rows
FROM stored JOIN moments USING (delivery) CROSS JOIN (VALUES ('raw'), ('clean')) l(layer)
