-- Cleaned events of the web feed followed by its repaired quarantined records, in DuckDB SQL.
SELECT * EXCLUDE (source_file), source_file LIKE 'repaired/%' AS replayed FROM cleaned_rows
