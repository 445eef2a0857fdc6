SELECT CAST(date_trunc('month', h.soh_OrderDate) AS DATE) AS order_month, pc.pc_Name AS category,
    count(*) AS order_lines, count(DISTINCT d.sod_SalesOrderID) AS orders,
    CAST(sum(d.sod_OrderQty) AS BIGINT) AS quantity, CAST(sum(d.sod_LineTotal) AS DECIMAL(38, 6)) AS revenue
FROM ({silver_order_detail}) d
JOIN ({silver_order_header}) h ON d.sod_SalesOrderID = h.soh_SalesOrderID
LEFT JOIN ({silver_product}) p ON d.sod_ProductID = p.p_ProductID
LEFT JOIN ({silver_product_category}) pc ON p.p_ProductCategoryID = pc.pc_ProductCategoryID
GROUP BY ALL
