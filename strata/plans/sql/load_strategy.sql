SELECT r.DBName, r.SchemaName, r.TableName, r.FileName,
    CASE WHEN (coalesce(r.FileName, '') = '' AND coalesce(r.WatermarkValue, '') <> '')
           OR (coalesce(r.FileName, '') <> '' AND (SELECT count(*) FROM load_history h WHERE h.file_name = r.FileName) > 0)
         THEN 'Incremental Load' ELSE 'Full Load' END AS acquisition_strategy,
    CASE WHEN (coalesce(r.FileName, '') = '' AND coalesce(r.WatermarkValue, '') <> '')
           OR (coalesce(r.FileName, '') <> '' AND (SELECT count(*) FROM load_history h WHERE h.file_name = r.FileName) > 0)
         THEN 'PK-Based Upsert' ELSE 'Truncate & Load' END AS merge_strategy
FROM source_registry r
