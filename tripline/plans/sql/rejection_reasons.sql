SELECT source_file, gate,
  count(*) FILTER (WHERE NOT passed[k]) AS failed_rows,
  count(*) FILTER (WHERE list_position(passed, false) = k) AS first_failed_rows
FROM (SELECT source_file, [g_present, g_order, g_duration, g_distance, g_locations, g_total, g_speed] AS passed FROM gated),
  (VALUES (1, 'timestamps_present'), (2, 'time_order'), (3, 'duration'), (4, 'distance'), (5, 'locations'), (6, 'total_amount'), (7, 'speed')) gates(k, gate)
GROUP BY source_file, gate
