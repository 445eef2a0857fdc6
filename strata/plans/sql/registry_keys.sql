WITH named AS (
    SELECT *, coalesce(TableName, regexp_replace(FileName, '\.[^.]*$', '')) AS source_name FROM source_registry
), prefixed AS (
    SELECT *, CASE WHEN regexp_replace(source_name, '[^A-Z]', '', 'g') <> ''
                   THEN lower(regexp_replace(source_name, '[^A-Z]', '', 'g')) || '_' END AS prefix
    FROM named
)
SELECT DBName, SchemaName, TableName, FileName, source_name, prefix,
    CASE WHEN PrimaryKeyColumns IS NULL OR trim(PrimaryKeyColumns) = '' OR prefix IS NULL THEN NULL
         ELSE list_transform(string_split(PrimaryKeyColumns, ','), lambda x: prefix || trim(x)) END AS key_columns
FROM prefixed
