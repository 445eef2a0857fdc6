-- Orders and total due per order date, each order by its newest version.
WITH ranked AS (
    SELECT SalesOrderID, OrderDate, TotalDue,
           row_number() OVER (PARTITION BY SalesOrderID
                              ORDER BY ModifiedDate DESC NULLS LAST, TotalDue DESC NULLS LAST, OrderDate DESC NULLS LAST) AS place
    FROM bronze_order_header
    WHERE SalesOrderID IS NOT NULL
)
SELECT CAST(OrderDate AS DATE) AS order_date, count(*) AS orders, CAST(sum(TotalDue) AS DECIMAL(38, 4)) AS total_due
FROM ranked
WHERE place = 1
GROUP BY 1
