-- Exact profile of every column of the silver order headers (numbers as doubles, times as UTC dates).
WITH s AS ({silver_order_header})
SELECT 'soh_SalesOrderID' AS column_name, CAST(min(CAST(soh_SalesOrderID AS DOUBLE)) AS VARCHAR) AS min_value, CAST(max(CAST(soh_SalesOrderID AS DOUBLE)) AS VARCHAR) AS max_value, count(DISTINCT CAST(soh_SalesOrderID AS DOUBLE)) AS distinct_count, count(*) - count(soh_SalesOrderID) AS null_count, stddev_samp(CAST(soh_SalesOrderID AS DOUBLE)) AS std_dev, avg(CAST(soh_SalesOrderID AS DOUBLE)) AS mean_value, sum(CAST(soh_SalesOrderID AS DOUBLE)) AS sum_value FROM s
UNION ALL SELECT 'soh_RevisionNumber' AS column_name, CAST(min(CAST(soh_RevisionNumber AS DOUBLE)) AS VARCHAR) AS min_value, CAST(max(CAST(soh_RevisionNumber AS DOUBLE)) AS VARCHAR) AS max_value, count(DISTINCT CAST(soh_RevisionNumber AS DOUBLE)) AS distinct_count, count(*) - count(soh_RevisionNumber) AS null_count, stddev_samp(CAST(soh_RevisionNumber AS DOUBLE)) AS std_dev, avg(CAST(soh_RevisionNumber AS DOUBLE)) AS mean_value, sum(CAST(soh_RevisionNumber AS DOUBLE)) AS sum_value FROM s
UNION ALL SELECT 'soh_OrderDate', strftime(min(CAST(soh_OrderDate AS DATE)), '%Y-%m-%d'), strftime(max(CAST(soh_OrderDate AS DATE)), '%Y-%m-%d'), count(DISTINCT CAST(soh_OrderDate AS DATE)), count(*) - count(soh_OrderDate), NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE FROM s
UNION ALL SELECT 'soh_DueDate', strftime(min(CAST(soh_DueDate AS DATE)), '%Y-%m-%d'), strftime(max(CAST(soh_DueDate AS DATE)), '%Y-%m-%d'), count(DISTINCT CAST(soh_DueDate AS DATE)), count(*) - count(soh_DueDate), NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE FROM s
UNION ALL SELECT 'soh_ShipDate', strftime(min(CAST(soh_ShipDate AS DATE)), '%Y-%m-%d'), strftime(max(CAST(soh_ShipDate AS DATE)), '%Y-%m-%d'), count(DISTINCT CAST(soh_ShipDate AS DATE)), count(*) - count(soh_ShipDate), NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE FROM s
UNION ALL SELECT 'soh_Status' AS column_name, CAST(min(CAST(soh_Status AS DOUBLE)) AS VARCHAR) AS min_value, CAST(max(CAST(soh_Status AS DOUBLE)) AS VARCHAR) AS max_value, count(DISTINCT CAST(soh_Status AS DOUBLE)) AS distinct_count, count(*) - count(soh_Status) AS null_count, stddev_samp(CAST(soh_Status AS DOUBLE)) AS std_dev, avg(CAST(soh_Status AS DOUBLE)) AS mean_value, sum(CAST(soh_Status AS DOUBLE)) AS sum_value FROM s
UNION ALL SELECT 'soh_OnlineOrderFlag', CAST(min(soh_OnlineOrderFlag) AS VARCHAR), CAST(max(soh_OnlineOrderFlag) AS VARCHAR), count(DISTINCT soh_OnlineOrderFlag), count(*) - count(soh_OnlineOrderFlag), NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE FROM s
UNION ALL SELECT 'soh_SalesOrderNumber', CAST(min(soh_SalesOrderNumber) AS VARCHAR), CAST(max(soh_SalesOrderNumber) AS VARCHAR), count(DISTINCT soh_SalesOrderNumber), count(*) - count(soh_SalesOrderNumber), NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE FROM s
UNION ALL SELECT 'soh_PurchaseOrderNumber', CAST(min(soh_PurchaseOrderNumber) AS VARCHAR), CAST(max(soh_PurchaseOrderNumber) AS VARCHAR), count(DISTINCT soh_PurchaseOrderNumber), count(*) - count(soh_PurchaseOrderNumber), NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE FROM s
UNION ALL SELECT 'soh_AccountNumber', CAST(min(soh_AccountNumber) AS VARCHAR), CAST(max(soh_AccountNumber) AS VARCHAR), count(DISTINCT soh_AccountNumber), count(*) - count(soh_AccountNumber), NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE FROM s
UNION ALL SELECT 'soh_CustomerID' AS column_name, CAST(min(CAST(soh_CustomerID AS DOUBLE)) AS VARCHAR) AS min_value, CAST(max(CAST(soh_CustomerID AS DOUBLE)) AS VARCHAR) AS max_value, count(DISTINCT CAST(soh_CustomerID AS DOUBLE)) AS distinct_count, count(*) - count(soh_CustomerID) AS null_count, stddev_samp(CAST(soh_CustomerID AS DOUBLE)) AS std_dev, avg(CAST(soh_CustomerID AS DOUBLE)) AS mean_value, sum(CAST(soh_CustomerID AS DOUBLE)) AS sum_value FROM s
UNION ALL SELECT 'soh_ShipToAddressID' AS column_name, CAST(min(CAST(soh_ShipToAddressID AS DOUBLE)) AS VARCHAR) AS min_value, CAST(max(CAST(soh_ShipToAddressID AS DOUBLE)) AS VARCHAR) AS max_value, count(DISTINCT CAST(soh_ShipToAddressID AS DOUBLE)) AS distinct_count, count(*) - count(soh_ShipToAddressID) AS null_count, stddev_samp(CAST(soh_ShipToAddressID AS DOUBLE)) AS std_dev, avg(CAST(soh_ShipToAddressID AS DOUBLE)) AS mean_value, sum(CAST(soh_ShipToAddressID AS DOUBLE)) AS sum_value FROM s
UNION ALL SELECT 'soh_BillToAddressID' AS column_name, CAST(min(CAST(soh_BillToAddressID AS DOUBLE)) AS VARCHAR) AS min_value, CAST(max(CAST(soh_BillToAddressID AS DOUBLE)) AS VARCHAR) AS max_value, count(DISTINCT CAST(soh_BillToAddressID AS DOUBLE)) AS distinct_count, count(*) - count(soh_BillToAddressID) AS null_count, stddev_samp(CAST(soh_BillToAddressID AS DOUBLE)) AS std_dev, avg(CAST(soh_BillToAddressID AS DOUBLE)) AS mean_value, sum(CAST(soh_BillToAddressID AS DOUBLE)) AS sum_value FROM s
UNION ALL SELECT 'soh_ShipMethod', CAST(min(soh_ShipMethod) AS VARCHAR), CAST(max(soh_ShipMethod) AS VARCHAR), count(DISTINCT soh_ShipMethod), count(*) - count(soh_ShipMethod), NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE FROM s
UNION ALL SELECT 'soh_CreditCardApprovalCode', CAST(min(soh_CreditCardApprovalCode) AS VARCHAR), CAST(max(soh_CreditCardApprovalCode) AS VARCHAR), count(DISTINCT soh_CreditCardApprovalCode), count(*) - count(soh_CreditCardApprovalCode), NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE FROM s
UNION ALL SELECT 'soh_SubTotal' AS column_name, CAST(min(CAST(soh_SubTotal AS DOUBLE)) AS VARCHAR) AS min_value, CAST(max(CAST(soh_SubTotal AS DOUBLE)) AS VARCHAR) AS max_value, count(DISTINCT CAST(soh_SubTotal AS DOUBLE)) AS distinct_count, count(*) - count(soh_SubTotal) AS null_count, stddev_samp(CAST(soh_SubTotal AS DOUBLE)) AS std_dev, avg(CAST(soh_SubTotal AS DOUBLE)) AS mean_value, sum(CAST(soh_SubTotal AS DOUBLE)) AS sum_value FROM s
UNION ALL SELECT 'soh_TaxAmt' AS column_name, CAST(min(CAST(soh_TaxAmt AS DOUBLE)) AS VARCHAR) AS min_value, CAST(max(CAST(soh_TaxAmt AS DOUBLE)) AS VARCHAR) AS max_value, count(DISTINCT CAST(soh_TaxAmt AS DOUBLE)) AS distinct_count, count(*) - count(soh_TaxAmt) AS null_count, stddev_samp(CAST(soh_TaxAmt AS DOUBLE)) AS std_dev, avg(CAST(soh_TaxAmt AS DOUBLE)) AS mean_value, sum(CAST(soh_TaxAmt AS DOUBLE)) AS sum_value FROM s
UNION ALL SELECT 'soh_Freight' AS column_name, CAST(min(CAST(soh_Freight AS DOUBLE)) AS VARCHAR) AS min_value, CAST(max(CAST(soh_Freight AS DOUBLE)) AS VARCHAR) AS max_value, count(DISTINCT CAST(soh_Freight AS DOUBLE)) AS distinct_count, count(*) - count(soh_Freight) AS null_count, stddev_samp(CAST(soh_Freight AS DOUBLE)) AS std_dev, avg(CAST(soh_Freight AS DOUBLE)) AS mean_value, sum(CAST(soh_Freight AS DOUBLE)) AS sum_value FROM s
UNION ALL SELECT 'soh_TotalDue' AS column_name, CAST(min(CAST(soh_TotalDue AS DOUBLE)) AS VARCHAR) AS min_value, CAST(max(CAST(soh_TotalDue AS DOUBLE)) AS VARCHAR) AS max_value, count(DISTINCT CAST(soh_TotalDue AS DOUBLE)) AS distinct_count, count(*) - count(soh_TotalDue) AS null_count, stddev_samp(CAST(soh_TotalDue AS DOUBLE)) AS std_dev, avg(CAST(soh_TotalDue AS DOUBLE)) AS mean_value, sum(CAST(soh_TotalDue AS DOUBLE)) AS sum_value FROM s
UNION ALL SELECT 'soh_Comment', CAST(min(soh_Comment) AS VARCHAR), CAST(max(soh_Comment) AS VARCHAR), count(DISTINCT soh_Comment), count(*) - count(soh_Comment), NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE FROM s
UNION ALL SELECT 'soh_rowguid', CAST(min(soh_rowguid) AS VARCHAR), CAST(max(soh_rowguid) AS VARCHAR), count(DISTINCT soh_rowguid), count(*) - count(soh_rowguid), NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE FROM s
UNION ALL SELECT 'soh_ModifiedDate', strftime(min(CAST(soh_ModifiedDate AS DATE)), '%Y-%m-%d'), strftime(max(CAST(soh_ModifiedDate AS DATE)), '%Y-%m-%d'), count(DISTINCT CAST(soh_ModifiedDate AS DATE)), count(*) - count(soh_ModifiedDate), NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE FROM s
UNION ALL SELECT 'created_by', CAST(min(created_by) AS VARCHAR), CAST(max(created_by) AS VARCHAR), count(DISTINCT created_by), count(*) - count(created_by), NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE FROM s
UNION ALL SELECT 'created_date', strftime(min(CAST(created_date AS DATE)), '%Y-%m-%d'), strftime(max(CAST(created_date AS DATE)), '%Y-%m-%d'), count(DISTINCT CAST(created_date AS DATE)), count(*) - count(created_date), NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE FROM s
UNION ALL SELECT 'last_updated_by', CAST(min(last_updated_by) AS VARCHAR), CAST(max(last_updated_by) AS VARCHAR), count(DISTINCT last_updated_by), count(*) - count(last_updated_by), NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE FROM s
UNION ALL SELECT 'last_updated_date', strftime(min(CAST(last_updated_date AS DATE)), '%Y-%m-%d'), strftime(max(CAST(last_updated_date AS DATE)), '%Y-%m-%d'), count(DISTINCT CAST(last_updated_date AS DATE)), count(*) - count(last_updated_date), NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE FROM s
