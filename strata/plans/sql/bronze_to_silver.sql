WITH files AS ({landed_files}),
day_batch AS (
    SELECT source_name, arg_max(source_file, batch_ts) AS source_file, arg_max(row_count, batch_ts) AS row_count
    FROM files WHERE batch_ts IS NOT NULL AND load_date = DATE '2026-02-15' AND table_name LIKE 'bronze_%'
    GROUP BY source_name
),
sources AS (SELECT DISTINCT source_name FROM files WHERE table_name LIKE 'bronze_%'),
batch_keys AS (
    SELECT 'Customer' AS source_name, count(DISTINCT CustomerID) AS k FROM bronze_customer WHERE source_file IN (SELECT source_file FROM day_batch)
    UNION ALL SELECT 'Address', count(DISTINCT AddressID) FROM bronze_address WHERE source_file IN (SELECT source_file FROM day_batch)
    UNION ALL SELECT 'CustomerAddress', count(DISTINCT (CustomerID, AddressID)) FROM bronze_customer_address WHERE source_file IN (SELECT source_file FROM day_batch)
    UNION ALL SELECT 'Product', count(DISTINCT ProductID) FROM bronze_product WHERE source_file IN (SELECT source_file FROM day_batch)
    UNION ALL SELECT 'ProductCategory', count(DISTINCT ProductCategoryID) FROM bronze_product_category WHERE source_file IN (SELECT source_file FROM day_batch)
    UNION ALL SELECT 'ProductDescription', count(DISTINCT ProductDescriptionID) FROM bronze_product_description WHERE source_file IN (SELECT source_file FROM day_batch)
    UNION ALL SELECT 'ProductModelProductDescription', count(DISTINCT (ProductModelID, ProductDescriptionID, Culture)) FROM bronze_model_description WHERE source_file IN (SELECT source_file FROM day_batch)
    UNION ALL SELECT 'SalesOrderHeader', count(DISTINCT SalesOrderID) FROM bronze_order_header WHERE source_file IN (SELECT source_file FROM day_batch)
    UNION ALL SELECT 'SalesOrderDetail', count(DISTINCT (SalesOrderID, SalesOrderDetailID)) FROM bronze_order_detail WHERE source_file IN (SELECT source_file FROM day_batch)
)
SELECT 'SalesLT' AS schema_name, s.source_name AS table_name,
    CASE WHEN b.source_file IS NOT NULL AND b.row_count > 0 THEN 'Succeeded' ELSE 'Skipped' END AS status,
    CASE WHEN b.row_count > 0 THEN b.source_file END AS source_file,
    CASE WHEN b.row_count > 0 THEN b.row_count END AS rows_read,
    CASE WHEN b.row_count > 0 THEN k.k END AS keys_merged
FROM sources s LEFT JOIN day_batch b USING (source_name) LEFT JOIN batch_keys k USING (source_name)
