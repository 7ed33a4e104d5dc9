WITH d AS (
  SELECT DISTINCT ON (source_file, delivery) source_file, delivery, landed_at FROM landed_files
), marked AS (
  SELECT d.*, EXISTS (SELECT 1 FROM footer_errors e WHERE e.source_file = d.source_file AND e.delivery = d.delivery) AS bad,
    row_number() OVER (PARTITION BY source_file ORDER BY landed_at DESC, delivery DESC) AS recent
  FROM d
), per_file AS (
  SELECT source_file,
    bool_or(recent = 1 AND NOT bad) AS latest_ok,
    arg_max(delivery, landed_at) FILTER (WHERE NOT bad) AS last_delivery
  FROM marked GROUP BY source_file
)
SELECT p.source_file, CAST(p.last_delivery AS INTEGER) AS last_delivery,
  CAST(coalesce(c.raw_rows, 0) AS BIGINT) AS raw_rows,
  CAST(coalesce(c.clean_rows, 0) AS BIGINT) AS clean_rows,
  CASE WHEN p.latest_ok THEN 'completed' ELSE 'failed' END AS status
FROM per_file p
LEFT JOIN delivery_counts c ON c.source_file = p.source_file AND c.delivery = p.last_delivery
