SELECT source_file,
  count(*) AS raw_rows,
  CAST(count(*) FILTER (WHERE g_present AND g_order AND g_duration AND g_distance AND g_locations AND g_total AND g_speed) AS BIGINT) AS clean_rows,
  count(*) - count(*) FILTER (WHERE g_present AND g_order AND g_duration AND g_distance AND g_locations AND g_total AND g_speed) AS rejected_rows
FROM gated GROUP BY source_file
