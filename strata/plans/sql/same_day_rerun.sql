-- What each well-named file brings when all of them are merged in time order.
WITH files AS (
    SELECT *, row_number() OVER (PARTITION BY source_name, load_date ORDER BY batch_ts) AS run_of_day
    FROM ({model_files}) WHERE batch_ts IS NOT NULL AND source_name <> 'CustomerSourceDemo'
), held AS (
    SELECT DISTINCT source_name, source_file, batch_ts, k FROM ({landed_keys}) JOIN files USING (source_name, source_file) WHERE k IS NOT NULL
), told AS (
    SELECT *, batch_ts = min(batch_ts) OVER (PARTITION BY source_name, k) AS is_new FROM held
), counted AS (
    SELECT source_file, count(*) FILTER (NOT is_new) AS keys_updated, count(*) FILTER (is_new) AS keys_inserted FROM told GROUP BY source_file
)
SELECT source_file, source_name, load_date, run_of_day, row_count AS rows_read,
    coalesce(keys_updated, 0) AS keys_updated, coalesce(keys_inserted, 0) AS keys_inserted,
    sum(coalesce(keys_inserted, 0)) OVER (PARTITION BY source_name ORDER BY batch_ts) AS silver_keys
FROM files LEFT JOIN counted USING (source_file)
