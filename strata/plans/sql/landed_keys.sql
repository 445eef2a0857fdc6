-- Key and modification time of every landed row of the sales sources.
SELECT 'Customer' AS source_name, source_file, CAST(CustomerID AS VARCHAR) AS k, ModifiedDate AS modified FROM bronze_customer
UNION ALL SELECT 'Address' AS source_name, source_file, CAST(AddressID AS VARCHAR) AS k, ModifiedDate AS modified FROM bronze_address
UNION ALL SELECT 'CustomerAddress' AS source_name, source_file, CustomerID || '|' || AddressID AS k, ModifiedDate AS modified FROM bronze_customer_address
UNION ALL SELECT 'Product' AS source_name, source_file, CAST(ProductID AS VARCHAR) AS k, ModifiedDate AS modified FROM bronze_product
UNION ALL SELECT 'ProductCategory' AS source_name, source_file, CAST(ProductCategoryID AS VARCHAR) AS k, ModifiedDate AS modified FROM bronze_product_category
UNION ALL SELECT 'ProductDescription' AS source_name, source_file, CAST(ProductDescriptionID AS VARCHAR) AS k, ModifiedDate AS modified FROM bronze_product_description
UNION ALL SELECT 'ProductModelProductDescription' AS source_name, source_file, ProductModelID || '|' || ProductDescriptionID || '|' || Culture AS k, ModifiedDate AS modified FROM bronze_model_description
UNION ALL SELECT 'ProductModel' AS source_name, source_file, CAST(ProductModelID AS VARCHAR) AS k, ModifiedDate AS modified FROM bronze_product_model
UNION ALL SELECT 'SalesOrderHeader' AS source_name, source_file, CAST(SalesOrderID AS VARCHAR) AS k, ModifiedDate AS modified FROM bronze_order_header
UNION ALL SELECT 'SalesOrderDetail' AS source_name, source_file, SalesOrderID || '|' || SalesOrderDetailID AS k, ModifiedDate AS modified FROM bronze_order_detail
