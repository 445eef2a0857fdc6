WITH staged AS (
    SELECT * FROM load_history WHERE pipeline_status IS NULL AND pipeline_name <> 'pl_master_ingest'
)
SELECT min(ADFName) AS ADFName, 'pl_master_ingest' AS pipeline_name, pipeline_group_id,
    pipeline_group_id AS pipeline_run_id, min(pipeline_trigger_type) AS pipeline_trigger_type,
    min(job_start_date) AS job_start_date,
    NULL::VARCHAR AS source_type, NULL::VARCHAR AS db_name, NULL::VARCHAR AS schema_name,
    NULL::VARCHAR AS table_name, NULL::VARCHAR AS file_name, NULL::VARCHAR AS acquisition_strategy,
    NULL::VARCHAR AS merge_strategy, NULL::BIGINT AS data_read, NULL::BIGINT AS data_written,
    NULL::BIGINT AS files_read, NULL::BIGINT AS files_written, NULL::VARCHAR AS table_load_status,
    max(job_end_date) AS job_end_date,
    CAST(epoch(date_trunc('second', max(job_end_date))) - epoch(date_trunc('second', min(job_start_date))) AS INTEGER) AS job_duration,
    CASE WHEN bool_and(coalesce(table_load_status = 'Succeeded', false)) THEN 'Succeeded' ELSE 'Failed' END AS pipeline_status
FROM staged
WHERE pipeline_group_id NOT IN (SELECT pipeline_group_id FROM load_history WHERE pipeline_name = 'pl_master_ingest')
GROUP BY pipeline_group_id
