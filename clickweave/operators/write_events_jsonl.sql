-- Lines per landing date of the web feed, in DuckDB SQL.
SELECT CAST(regexp_extract(source_file, 'date=(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS file_date, count(*) AS lines
FROM raw_events GROUP BY 1
