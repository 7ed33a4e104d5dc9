WITH again AS (
  SELECT DISTINCT source_file FROM landed_files WHERE delivery = 2
), s AS (
  SELECT a.source_file,
    EXISTS (SELECT 1 FROM footer_errors e WHERE e.source_file = a.source_file AND e.delivery = 1) AS d1_bad,
    EXISTS (SELECT 1 FROM footer_errors e WHERE e.source_file = a.source_file AND e.delivery = 2) AS d2_bad,
    coalesce(c1.raw_rows, 0) AS r1, coalesce(c1.clean_rows, 0) AS k1,
    coalesce(c2.raw_rows, 0) AS r2, coalesce(c2.clean_rows, 0) AS k2
  FROM again a
  LEFT JOIN delivery_counts c1 ON c1.source_file = a.source_file AND c1.delivery = 1
  LEFT JOIN delivery_counts c2 ON c2.source_file = a.source_file AND c2.delivery = 2
)
SELECT source_file,
  CAST(CASE WHEN NOT d2_bad THEN r2 ELSE r1 END AS BIGINT) AS raw_rows,
  CAST(CASE WHEN NOT d2_bad THEN k2 ELSE k1 END AS BIGINT) AS clean_rows,
  CASE WHEN NOT d2_bad THEN 'completed' ELSE 'failed' END AS status,
  CAST(CASE WHEN NOT d2_bad THEN r2 ELSE r1 END AS BIGINT) AS row_count
FROM s
WHERE NOT (d1_bad AND d2_bad)
