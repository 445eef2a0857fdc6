WITH log AS (SELECT DISTINCT * FROM load_history),
runs AS (SELECT DISTINCT pipeline_group_id, ADFName, pipeline_status, job_start_date, job_end_date
         FROM log WHERE pipeline_name = 'pl_master_ingest'),
loads AS (
    SELECT pipeline_group_id, count(DISTINCT pipeline_run_id) AS loads,
        count(DISTINCT pipeline_run_id) FILTER (WHERE table_load_status = 'Failed') AS failed_loads
    FROM log WHERE pipeline_name <> 'pl_master_ingest' GROUP BY pipeline_group_id
)
SELECT r.pipeline_group_id, r.ADFName AS data_factory, r.pipeline_status AS status, r.job_start_date,
    r.job_end_date, coalesce(l.loads, 0) AS loads, coalesce(l.failed_loads, 0) AS failed_loads
FROM runs r LEFT JOIN loads l USING (pipeline_group_id)
