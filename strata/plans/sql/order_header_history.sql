-- Every daily version of each order header: per order and daily batch holding it, the
-- batch's row (greatest ModifiedDate, ties by the filled values), valid until the next
-- batch holding the order.
WITH files AS (
    SELECT DISTINCT source_file, split_part(source_file, '/', 7) AS file_name,
           try_cast(split_part(source_file, '/', 4) || '-' || split_part(source_file, '/', 5) || '-'
                    || split_part(source_file, '/', 6) AS DATE) AS load_date
    FROM bronze_order_header
), stamped AS (
    SELECT *, CASE WHEN regexp_full_match(file_name,
                   'SalesOrderHeader_[0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}-[0-9]{2}-[0-9]{2}\.parquet')
              THEN try_strptime(substr(file_name, 18, 19), '%Y-%m-%d_%H-%M-%S') END AS batch_ts
    FROM files
), daily AS (
    SELECT load_date, arg_max(source_file, batch_ts) AS source_file, max(batch_ts) AS batch_ts
    FROM stamped WHERE batch_ts IS NOT NULL GROUP BY load_date
), filled AS (
    SELECT d.batch_ts,
        SalesOrderID AS soh_SalesOrderID,
        coalesce(RevisionNumber, -1) AS soh_RevisionNumber,
        coalesce(OrderDate, TIMESTAMPTZ '1900-01-01 00:00:00+00') AS soh_OrderDate,
        coalesce(DueDate, TIMESTAMPTZ '1900-01-01 00:00:00+00') AS soh_DueDate,
        coalesce(ShipDate, TIMESTAMPTZ '1900-01-01 00:00:00+00') AS soh_ShipDate,
        coalesce(Status, -1) AS soh_Status,
        OnlineOrderFlag AS soh_OnlineOrderFlag,
        coalesce(SalesOrderNumber, 'NA') AS soh_SalesOrderNumber,
        coalesce(PurchaseOrderNumber, 'NA') AS soh_PurchaseOrderNumber,
        coalesce(AccountNumber, 'NA') AS soh_AccountNumber,
        coalesce(CustomerID, -1) AS soh_CustomerID,
        coalesce(ShipToAddressID, -1) AS soh_ShipToAddressID,
        coalesce(BillToAddressID, -1) AS soh_BillToAddressID,
        coalesce(ShipMethod, 'NA') AS soh_ShipMethod,
        coalesce(CreditCardApprovalCode, 'NA') AS soh_CreditCardApprovalCode,
        coalesce(SubTotal, -1) AS soh_SubTotal,
        coalesce(TaxAmt, -1) AS soh_TaxAmt,
        coalesce(Freight, -1) AS soh_Freight,
        coalesce(TotalDue, -1) AS soh_TotalDue,
        coalesce(Comment, 'NA') AS soh_Comment,
        coalesce(rowguid, 'NA') AS soh_rowguid,
        coalesce(ModifiedDate, TIMESTAMPTZ '1900-01-01 00:00:00+00') AS soh_ModifiedDate
    FROM bronze_order_header b JOIN daily d USING (source_file)
), per_batch AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY soh_SalesOrderID, batch_ts ORDER BY soh_ModifiedDate DESC,
            soh_RevisionNumber DESC, soh_OrderDate DESC, soh_DueDate DESC, soh_ShipDate DESC, soh_Status DESC,
            soh_OnlineOrderFlag DESC NULLS LAST, soh_SalesOrderNumber DESC, soh_PurchaseOrderNumber DESC,
            soh_AccountNumber DESC, soh_CustomerID DESC, soh_ShipToAddressID DESC, soh_BillToAddressID DESC,
            soh_ShipMethod DESC, soh_CreditCardApprovalCode DESC, soh_SubTotal DESC, soh_TaxAmt DESC,
            soh_Freight DESC, soh_TotalDue DESC, soh_Comment DESC, soh_rowguid DESC) AS rn
        FROM filled
    ) WHERE rn = 1
)
SELECT * EXCLUDE (batch_ts),
    batch_ts AS valid_from,
    lead(batch_ts) OVER (PARTITION BY soh_SalesOrderID ORDER BY batch_ts) AS valid_to,
    lead(batch_ts) OVER (PARTITION BY soh_SalesOrderID ORDER BY batch_ts) IS NULL AS is_current,
    row_number() OVER (PARTITION BY soh_SalesOrderID ORDER BY batch_ts) AS version
FROM per_batch
