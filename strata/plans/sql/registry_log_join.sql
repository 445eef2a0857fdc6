SELECT r.*, l.table_name, l.file_name, l.max_job_end_date
FROM source_registry r LEFT JOIN ({last_successful_load}) l
  ON coalesce(r.TableName, '') = coalesce(l.table_name, '') AND coalesce(r.FileName, '') = coalesce(l.file_name, '')
