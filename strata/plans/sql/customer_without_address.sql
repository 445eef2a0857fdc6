SELECT c.c_CustomerID AS CustomerID, c.c_CompanyName AS CompanyName
FROM ({silver_customer}) c
WHERE NOT EXISTS (SELECT 1 FROM ({silver_customer_address}) ca WHERE ca.ca_CustomerID = c.c_CustomerID)
