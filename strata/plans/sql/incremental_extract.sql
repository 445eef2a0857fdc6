WITH mark AS (
    SELECT max(try_strptime(nullif(trim(WatermarkValue), ''), '%Y-%m-%d %H:%M:%S')) AS m FROM source_registry
    WHERE DBName = 'salesdb-core' AND SchemaName = 'SalesLT' AND TableName = 'SalesOrderHeader'
)
SELECT s.* FROM ({order_header_stand_in}) s, mark
WHERE mark.m IS NULL OR s.ModifiedDate > CAST(mark.m AS TIMESTAMPTZ)
