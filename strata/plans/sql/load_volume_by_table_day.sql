SELECT coalesce(table_name, file_name) AS source, CAST(job_start_date AS DATE) AS load_date,
    count(*) AS loads,
    count(*) FILTER (WHERE table_load_status = 'Succeeded') AS succeeded,
    count(*) FILTER (WHERE table_load_status = 'Failed') AS failed,
    CAST(sum(data_read) AS BIGINT) AS rows_read, CAST(sum(data_written) AS BIGINT) AS rows_written,
    CAST(sum(job_duration) AS BIGINT) AS seconds
FROM (SELECT DISTINCT * FROM load_history WHERE pipeline_name <> 'pl_master_ingest')
GROUP BY ALL
