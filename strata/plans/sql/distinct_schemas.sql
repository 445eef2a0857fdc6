SELECT DISTINCT SchemaName FROM source_registry WHERE SourceType = 'SQL'
