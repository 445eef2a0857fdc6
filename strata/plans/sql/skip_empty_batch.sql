WITH files AS ({landed_files}),
day_batch AS (
    SELECT source_name, arg_max(source_file, batch_ts) AS source_file, arg_max(row_count, batch_ts) AS row_count
    FROM files WHERE batch_ts IS NOT NULL AND load_date = DATE '2026-02-15' GROUP BY source_name
)
SELECT s.source_name,
    CASE WHEN b.source_file IS NOT NULL AND b.row_count > 0 THEN 'Ready' ELSE 'Skipped' END AS status,
    CASE WHEN b.source_file IS NOT NULL AND b.row_count > 0 THEN b.source_file END AS source_file
FROM (SELECT DISTINCT source_name FROM files) s LEFT JOIN day_batch b USING (source_name)
