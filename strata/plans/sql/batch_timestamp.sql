SELECT source_file, source_name, batch_ts FROM ({landed_files})
