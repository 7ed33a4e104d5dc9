SELECT f.source_file, s.status, s.row_count, coalesce(s.raw_rows, 0) AS raw_rows, coalesce(s.clean_rows, 0) AS clean_rows,
  coalesce(s.status <> 'completed' OR s.row_count <> s.raw_rows OR (s.raw_rows > 0 AND s.clean_rows = 0), true) AS needs_attention
FROM first_files f LEFT JOIN backfill_state s USING (source_file)
