SELECT DBName, TableName, SchemaName, FileName, SourceType, WatermarkColumn, WatermarkValue
FROM ({registry_log_join}) j
WHERE SourceType = 'SQL'
GROUP BY DBName, SchemaName, TableName, FileName, SourceType, PrimaryKeyColumns, WatermarkColumn, WatermarkValue
HAVING max(max_job_end_date) IS NULL OR max(max_job_end_date) < TIMESTAMPTZ '2026-03-30 12:00:00+00'
