-- The operational order-header table as of the last extract: each key's row with the
-- greatest ModifiedDate; rows tied there are decided by their values, column by column.
SELECT * EXCLUDE (rn) FROM (
    SELECT * EXCLUDE (source_file),
        row_number() OVER (PARTITION BY SalesOrderID ORDER BY ModifiedDate DESC NULLS LAST,
            RevisionNumber DESC NULLS LAST, OrderDate DESC NULLS LAST, DueDate DESC NULLS LAST,
            ShipDate DESC NULLS LAST, Status DESC NULLS LAST, OnlineOrderFlag DESC NULLS LAST,
            SalesOrderNumber DESC NULLS LAST, PurchaseOrderNumber DESC NULLS LAST, AccountNumber DESC NULLS LAST,
            CustomerID DESC NULLS LAST, ShipToAddressID DESC NULLS LAST, BillToAddressID DESC NULLS LAST,
            ShipMethod DESC NULLS LAST, CreditCardApprovalCode DESC NULLS LAST, SubTotal DESC NULLS LAST,
            TaxAmt DESC NULLS LAST, Freight DESC NULLS LAST, TotalDue DESC NULLS LAST, Comment DESC NULLS LAST,
            rowguid DESC NULLS LAST) AS rn
    FROM bronze_order_header
) WHERE rn = 1
