WITH keyed AS (
    SELECT DISTINCT * FROM (
        SELECT 'Customer' AS source_name, CAST(CustomerID AS VARCHAR) AS k FROM bronze_customer
        UNION ALL SELECT 'Address', CAST(AddressID AS VARCHAR) FROM bronze_address
        UNION ALL SELECT 'CustomerAddress', CustomerID || '|' || AddressID FROM bronze_customer_address
        UNION ALL SELECT 'Product', CAST(ProductID AS VARCHAR) FROM bronze_product
        UNION ALL SELECT 'ProductCategory', CAST(ProductCategoryID AS VARCHAR) FROM bronze_product_category
        UNION ALL SELECT 'ProductDescription', CAST(ProductDescriptionID AS VARCHAR) FROM bronze_product_description
        UNION ALL SELECT 'ProductModelProductDescription', ProductModelID || '|' || ProductDescriptionID || '|' || Culture FROM bronze_model_description
        UNION ALL SELECT 'ProductModel', CAST(ProductModelID AS VARCHAR) FROM bronze_product_model
        UNION ALL SELECT 'SalesOrderHeader', CAST(SalesOrderID AS VARCHAR) FROM bronze_order_header
        UNION ALL SELECT 'SalesOrderDetail', SalesOrderID || '|' || SalesOrderDetailID FROM bronze_order_detail
        UNION ALL SELECT 'CustomerSourceDemo', CAST(v_id AS VARCHAR) FROM ({csv_checked}) WHERE bad_column IS NULL
    )
), landed AS (SELECT source_name, count(*) AS landed_keys FROM keyed GROUP BY ALL),
stored AS (
    SELECT 'Customer' AS source_name, count(*) AS silver_keys FROM ({silver_customer})
    UNION ALL SELECT 'Address', count(*) FROM ({silver_address})
    UNION ALL SELECT 'CustomerAddress', count(*) FROM ({silver_customer_address})
    UNION ALL SELECT 'Product', count(*) FROM ({silver_product})
    UNION ALL SELECT 'ProductCategory', count(*) FROM ({silver_product_category})
    UNION ALL SELECT 'ProductDescription', count(*) FROM ({silver_product_description})
    UNION ALL SELECT 'ProductModelProductDescription', count(*) FROM ({silver_model_description})
    UNION ALL SELECT 'ProductModel', count(*) FROM ({silver_product_model})
    UNION ALL SELECT 'SalesOrderHeader', count(*) FROM ({silver_order_header})
    UNION ALL SELECT 'SalesOrderDetail', count(*) FROM ({silver_order_detail})
    UNION ALL SELECT 'CustomerSourceDemo', count(*) FROM ({silver_customer_demo})
), files AS (
    SELECT *, row_number() OVER (PARTITION BY source_name, load_date ORDER BY batch_ts DESC NULLS LAST) = 1 AND batch_ts IS NOT NULL AS loaded
    FROM ({model_files})
)
SELECT source_name, count(*) AS landed_files, sum(row_count)::BIGINT AS landed_rows, count(*) FILTER (loaded) AS loaded_files,
    coalesce(sum(row_count) FILTER (loaded), 0)::BIGINT AS loaded_rows, any_value(landed_keys) AS landed_keys, any_value(silver_keys) AS silver_keys,
    any_value(landed_keys) - any_value(silver_keys) AS lost_keys
FROM files JOIN landed USING (source_name) JOIN stored USING (source_name) GROUP BY source_name
