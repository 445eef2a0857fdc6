SELECT source_file, source_name, load_date, row_count FROM ({landed_files}) WHERE batch_ts IS NULL
