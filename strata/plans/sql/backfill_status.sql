WITH staged AS (
    SELECT * FROM load_history WHERE pipeline_status IS NULL AND pipeline_name <> 'pl_master_ingest'
), runs AS (
    SELECT pipeline_group_id,
        CASE WHEN bool_and(coalesce(table_load_status = 'Succeeded', false)) THEN 'Succeeded' ELSE 'Failed' END AS st
    FROM staged GROUP BY pipeline_group_id
)
SELECT * REPLACE (runs.st AS pipeline_status) FROM staged JOIN runs USING (pipeline_group_id)
