WITH log AS (SELECT DISTINCT * FROM load_history),
closed AS (
    SELECT pipeline_group_id, min(pipeline_status) AS pipeline_status FROM log WHERE pipeline_name = 'pl_master_ingest' GROUP BY ALL
), sources AS (
    SELECT pipeline_group_id, coalesce(bool_or(table_load_status = 'Succeeded'), false) AS loaded, coalesce(bool_or(table_load_status = 'Failed'), false) AS failed
    FROM log WHERE pipeline_name <> 'pl_master_ingest'
    GROUP BY pipeline_group_id, coalesce(db_name, ''), coalesce(schema_name, ''), coalesce(table_name, ''), coalesce(file_name, '')
), counted AS (
    SELECT pipeline_group_id, count(*) FILTER (loaded) AS l, count(*) FILTER (failed AND NOT loaded) AS f, count(*) FILTER (NOT loaded AND NOT failed) AS s
    FROM sources GROUP BY ALL
), moved AS (
    SELECT pipeline_group_id, sum(data_written) FILTER (table_load_status = 'Succeeded') AS l, sum(data_read) FILTER (table_load_status = 'Failed') AS f,
        sum(data_read) FILTER (coalesce(table_load_status, '') NOT IN ('Succeeded', 'Failed')) AS s
    FROM log WHERE pipeline_name <> 'pl_master_ingest' GROUP BY ALL
)
SELECT pipeline_group_id, pipeline_status, coalesce(c.l, 0) AS sources_loaded, coalesce(c.f, 0) AS sources_failed, coalesce(c.s, 0) AS sources_skipped,
    coalesce(m.l, 0)::BIGINT AS rows_loaded, coalesce(m.f, 0)::BIGINT AS rows_failed, coalesce(m.s, 0)::BIGINT AS rows_skipped
FROM closed LEFT JOIN counted c USING (pipeline_group_id) LEFT JOIN moved m USING (pipeline_group_id)
