WITH keyed AS (
    SELECT 'bronze_customer' AS table_name, source_file, ModifiedDate, [CAST(CustomerID AS VARCHAR)] AS k FROM bronze_customer
    UNION ALL SELECT 'bronze_address', source_file, ModifiedDate, [CAST(AddressID AS VARCHAR)] FROM bronze_address
    UNION ALL SELECT 'bronze_customer_address', source_file, ModifiedDate, [CAST(CustomerID AS VARCHAR), CAST(AddressID AS VARCHAR)] FROM bronze_customer_address
    UNION ALL SELECT 'bronze_product', source_file, ModifiedDate, [CAST(ProductID AS VARCHAR)] FROM bronze_product
    UNION ALL SELECT 'bronze_product_category', source_file, ModifiedDate, [CAST(ProductCategoryID AS VARCHAR)] FROM bronze_product_category
    UNION ALL SELECT 'bronze_product_description', source_file, ModifiedDate, [CAST(ProductDescriptionID AS VARCHAR)] FROM bronze_product_description
    UNION ALL SELECT 'bronze_model_description', source_file, ModifiedDate, [CAST(ProductModelID AS VARCHAR), CAST(ProductDescriptionID AS VARCHAR), Culture] FROM bronze_model_description
    UNION ALL SELECT 'bronze_order_header', source_file, ModifiedDate, [CAST(SalesOrderID AS VARCHAR)] FROM bronze_order_header
    UNION ALL SELECT 'bronze_order_detail', source_file, ModifiedDate, [CAST(SalesOrderID AS VARCHAR), CAST(SalesOrderDetailID AS VARCHAR)] FROM bronze_order_detail
),
files AS (
    SELECT f.table_name, f.source_file, f.batch_ts,
        (SELECT max(k2.ModifiedDate) FROM keyed k2 JOIN ({landed_files}) f2 USING (source_file)
         WHERE f2.table_name = f.table_name AND f2.batch_ts < f.batch_ts) AS mark
    FROM ({landed_files}) f WHERE f.batch_ts IS NOT NULL AND f.table_name <> 'landing_customer_demo'
)
SELECT f.table_name, f.source_file, count(*) AS rows,
    count(*) FILTER (WHERE k.ModifiedDate <= f.mark) AS late_rows,
    count(DISTINCT k.k) FILTER (WHERE k.ModifiedDate <= f.mark) AS late_keys
FROM files f JOIN keyed k ON k.source_file = f.source_file AND k.table_name = f.table_name
GROUP BY f.table_name, f.source_file
