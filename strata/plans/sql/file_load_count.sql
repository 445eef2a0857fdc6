SELECT file_name, count(*) AS load_count FROM load_history WHERE file_name IS NOT NULL GROUP BY file_name
