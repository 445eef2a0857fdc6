WITH files AS ({landed_files}),
daily AS (
    SELECT table_name, source_name, load_date, arg_max(source_file, batch_ts) AS source_file
    FROM files WHERE batch_ts IS NOT NULL GROUP BY ALL
),
marks AS (
    SELECT 'Customer' AS source_name, max(ModifiedDate) AS m FROM bronze_customer WHERE source_file IN (SELECT source_file FROM daily)
    UNION ALL SELECT 'Address', max(ModifiedDate) FROM bronze_address WHERE source_file IN (SELECT source_file FROM daily)
    UNION ALL SELECT 'CustomerAddress', max(ModifiedDate) FROM bronze_customer_address WHERE source_file IN (SELECT source_file FROM daily)
    UNION ALL SELECT 'Product', max(ModifiedDate) FROM bronze_product WHERE source_file IN (SELECT source_file FROM daily)
    UNION ALL SELECT 'ProductCategory', max(ModifiedDate) FROM bronze_product_category WHERE source_file IN (SELECT source_file FROM daily)
    UNION ALL SELECT 'ProductDescription', max(ModifiedDate) FROM bronze_product_description WHERE source_file IN (SELECT source_file FROM daily)
    UNION ALL SELECT 'ProductModelProductDescription', max(ModifiedDate) FROM bronze_model_description WHERE source_file IN (SELECT source_file FROM daily)
    UNION ALL SELECT 'SalesOrderHeader', max(ModifiedDate) FROM bronze_order_header WHERE source_file IN (SELECT source_file FROM daily)
    UNION ALL SELECT 'SalesOrderDetail', max(ModifiedDate) FROM bronze_order_detail WHERE source_file IN (SELECT source_file FROM daily)
    UNION ALL SELECT 'CustomerSourceDemo', CAST(max(v_ts) AS TIMESTAMPTZ) FROM ({csv_checked}) c
        WHERE bad_column IS NULL AND source_file IN (SELECT source_file FROM daily)
)
SELECT CASE WHEN source_name = 'CustomerSourceDemo' THEN 'FileIngest' ELSE 'SalesLT' END AS schema_name,
       source_name, m AS high_watermark
FROM marks WHERE source_name IN (SELECT source_name FROM daily)
