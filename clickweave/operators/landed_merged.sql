-- The web feed followed by the late re-delivery batch, in DuckDB SQL.
SELECT *, 0 AS _a1, source_file AS _a2, line_no AS _a3 FROM raw_events
UNION ALL
SELECT *, 1 AS _a1, source_file AS _a2, line_no AS _a3 FROM late_events
