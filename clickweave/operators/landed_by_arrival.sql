-- The web feed with files in order of their first listing in the delivery
-- log (arrival time, then path), then line, in DuckDB SQL.
SELECT r.*, f.first_arrived AS _a1, r.source_file AS _a2, r.line_no AS _a3
FROM raw_events r
JOIN (SELECT source_file, min(arrived_at) AS first_arrived FROM input_files WHERE feed = 'web' GROUP BY source_file) f
  ON r.source_file = f.source_file
