-- Keys that the files passed over by the daily loads insert, update or leave alone.
WITH files AS (
    SELECT source_name, source_file, batch_ts IS NULL OR row_number() OVER (PARTITION BY source_name, load_date ORDER BY batch_ts DESC NULLS LAST) > 1 AS passed
    FROM ({model_files})
), landed AS (
    SELECT source_name, source_file, k, modified FROM ({landed_keys})
    UNION ALL SELECT 'CustomerSourceDemo', source_file, CAST(v_id AS VARCHAR), v_ts FROM ({csv_checked}) WHERE bad_column IS NULL
), newest AS (
    SELECT source_name, k, max(coalesce(modified, TIMESTAMP '1900-01-01')) AS modified
    FROM landed JOIN files USING (source_name, source_file) WHERE passed AND k IS NOT NULL GROUP BY ALL
), silver AS (
    SELECT 'Customer' AS source_name, CAST(c_CustomerID AS VARCHAR) AS k, c_ModifiedDate AS stored FROM ({silver_customer})
    UNION ALL SELECT 'Address' AS source_name, CAST(a_AddressID AS VARCHAR) AS k, a_ModifiedDate AS stored FROM ({silver_address})
    UNION ALL SELECT 'CustomerAddress' AS source_name, ca_CustomerID || '|' || ca_AddressID AS k, ca_ModifiedDate AS stored FROM ({silver_customer_address})
    UNION ALL SELECT 'Product' AS source_name, CAST(p_ProductID AS VARCHAR) AS k, p_ModifiedDate AS stored FROM ({silver_product})
    UNION ALL SELECT 'ProductCategory' AS source_name, CAST(pc_ProductCategoryID AS VARCHAR) AS k, pc_ModifiedDate AS stored FROM ({silver_product_category})
    UNION ALL SELECT 'ProductDescription' AS source_name, CAST(pd_ProductDescriptionID AS VARCHAR) AS k, pd_ModifiedDate AS stored FROM ({silver_product_description})
    UNION ALL SELECT 'ProductModelProductDescription' AS source_name, pmpd_ProductModelID || '|' || pmpd_ProductDescriptionID || '|' || pmpd_Culture AS k, pmpd_ModifiedDate AS stored FROM ({silver_model_description})
    UNION ALL SELECT 'ProductModel' AS source_name, CAST(pm_ProductModelID AS VARCHAR) AS k, pm_ModifiedDate AS stored FROM ({silver_product_model})
    UNION ALL SELECT 'SalesOrderHeader' AS source_name, CAST(soh_SalesOrderID AS VARCHAR) AS k, soh_ModifiedDate AS stored FROM ({silver_order_header})
    UNION ALL SELECT 'SalesOrderDetail' AS source_name, sod_SalesOrderID || '|' || sod_SalesOrderDetailID AS k, sod_ModifiedDate AS stored FROM ({silver_order_detail})
    UNION ALL SELECT 'CustomerSourceDemo', CAST(csd_CustomerID AS VARCHAR), csd_Timestamp FROM ({silver_customer_demo})
), joined AS (
    SELECT source_name, n.k AS new_key, s.k AS old_key, modified, stored FROM newest n FULL JOIN silver s USING (source_name, k)
), outcomes AS (
    SELECT source_name, count(*) FILTER (old_key IS NULL) AS keys_inserted, count(*) FILTER (modified > stored) AS keys_updated,
        count(*) FILTER (modified <= stored) AS keys_dropped, count(*) AS silver_keys
    FROM joined GROUP BY source_name
)
SELECT source_name, count(*) FILTER (passed) AS passed_over_files, any_value(keys_inserted) AS keys_inserted, any_value(keys_updated) AS keys_updated,
    any_value(keys_dropped) AS keys_dropped, any_value(silver_keys) AS silver_keys
FROM files JOIN outcomes USING (source_name) GROUP BY source_name
