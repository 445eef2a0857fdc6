SELECT source_name, load_date, arg_max(source_file, batch_ts) AS source_file, max(batch_ts) AS batch_ts
FROM ({landed_files}) WHERE batch_ts IS NOT NULL GROUP BY source_name, load_date
