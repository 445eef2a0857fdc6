SELECT source_file, table_name, source_name, load_date, file_name, row_count FROM ({landed_files})
