-- The web feed in arrival order (file path, then line), in DuckDB SQL.
SELECT *, 0 AS _a1, source_file AS _a2, line_no AS _a3 FROM raw_events
