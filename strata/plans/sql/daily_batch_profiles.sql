-- Profile of every daily batch of every SQL source as loaded: one row per key and batch
-- (greatest ModifiedDate, ties by the row's values), NULLs filled, names prefixed.
WITH files AS ({landed_files}),
d_c AS (
    SELECT load_date, arg_max(source_file, batch_ts) AS source_file FROM files
    WHERE table_name = 'bronze_customer' AND batch_ts IS NOT NULL GROUP BY load_date
), o_c AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT d.load_date, b.*, row_number() OVER (PARTITION BY d.load_date, b.CustomerID
            ORDER BY ModifiedDate DESC NULLS LAST, NameStyle DESC NULLS LAST, Title DESC NULLS LAST, FirstName DESC NULLS LAST, MiddleName DESC NULLS LAST, LastName DESC NULLS LAST, Suffix DESC NULLS LAST, CompanyName DESC NULLS LAST, SalesPerson DESC NULLS LAST, EmailAddress DESC NULLS LAST, Phone DESC NULLS LAST, PasswordHash DESC NULLS LAST, PasswordSalt DESC NULLS LAST, rowguid DESC NULLS LAST, ModifiedDate DESC NULLS LAST) AS rn
        FROM bronze_customer b JOIN d_c d USING (source_file)
    ) WHERE rn = 1
), f_c AS (
    SELECT load_date,
            coalesce(CustomerID, -1) AS c_CustomerID, CustomerID IS NULL AS nb_CustomerID,
            NameStyle AS c_NameStyle, NameStyle IS NULL AS nb_NameStyle,
            coalesce(Title, 'NA') AS c_Title, Title IS NULL AS nb_Title,
            coalesce(FirstName, 'NA') AS c_FirstName, FirstName IS NULL AS nb_FirstName,
            coalesce(MiddleName, 'NA') AS c_MiddleName, MiddleName IS NULL AS nb_MiddleName,
            coalesce(LastName, 'NA') AS c_LastName, LastName IS NULL AS nb_LastName,
            coalesce(Suffix, 'NA') AS c_Suffix, Suffix IS NULL AS nb_Suffix,
            coalesce(CompanyName, 'NA') AS c_CompanyName, CompanyName IS NULL AS nb_CompanyName,
            coalesce(SalesPerson, 'NA') AS c_SalesPerson, SalesPerson IS NULL AS nb_SalesPerson,
            coalesce(EmailAddress, 'NA') AS c_EmailAddress, EmailAddress IS NULL AS nb_EmailAddress,
            coalesce(Phone, 'NA') AS c_Phone, Phone IS NULL AS nb_Phone,
            coalesce(PasswordHash, 'NA') AS c_PasswordHash, PasswordHash IS NULL AS nb_PasswordHash,
            coalesce(PasswordSalt, 'NA') AS c_PasswordSalt, PasswordSalt IS NULL AS nb_PasswordSalt,
            coalesce(rowguid, 'NA') AS c_rowguid, rowguid IS NULL AS nb_rowguid,
            coalesce(ModifiedDate, TIMESTAMPTZ '1900-01-01 00:00:00+00') AS c_ModifiedDate, ModifiedDate IS NULL AS nb_ModifiedDate
    FROM o_c
),
d_a AS (
    SELECT load_date, arg_max(source_file, batch_ts) AS source_file FROM files
    WHERE table_name = 'bronze_address' AND batch_ts IS NOT NULL GROUP BY load_date
), o_a AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT d.load_date, b.*, row_number() OVER (PARTITION BY d.load_date, b.AddressID
            ORDER BY ModifiedDate DESC NULLS LAST, AddressLine1 DESC NULLS LAST, AddressLine2 DESC NULLS LAST, City DESC NULLS LAST, StateProvince DESC NULLS LAST, CountryRegion DESC NULLS LAST, PostalCode DESC NULLS LAST, rowguid DESC NULLS LAST, ModifiedDate DESC NULLS LAST) AS rn
        FROM bronze_address b JOIN d_a d USING (source_file)
    ) WHERE rn = 1
), f_a AS (
    SELECT load_date,
            coalesce(AddressID, -1) AS a_AddressID, AddressID IS NULL AS nb_AddressID,
            coalesce(AddressLine1, 'NA') AS a_AddressLine1, AddressLine1 IS NULL AS nb_AddressLine1,
            coalesce(AddressLine2, 'NA') AS a_AddressLine2, AddressLine2 IS NULL AS nb_AddressLine2,
            coalesce(City, 'NA') AS a_City, City IS NULL AS nb_City,
            coalesce(StateProvince, 'NA') AS a_StateProvince, StateProvince IS NULL AS nb_StateProvince,
            coalesce(CountryRegion, 'NA') AS a_CountryRegion, CountryRegion IS NULL AS nb_CountryRegion,
            coalesce(PostalCode, 'NA') AS a_PostalCode, PostalCode IS NULL AS nb_PostalCode,
            coalesce(rowguid, 'NA') AS a_rowguid, rowguid IS NULL AS nb_rowguid,
            coalesce(ModifiedDate, TIMESTAMPTZ '1900-01-01 00:00:00+00') AS a_ModifiedDate, ModifiedDate IS NULL AS nb_ModifiedDate
    FROM o_a
),
d_ca AS (
    SELECT load_date, arg_max(source_file, batch_ts) AS source_file FROM files
    WHERE table_name = 'bronze_customer_address' AND batch_ts IS NOT NULL GROUP BY load_date
), o_ca AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT d.load_date, b.*, row_number() OVER (PARTITION BY d.load_date, b.CustomerID, b.AddressID
            ORDER BY ModifiedDate DESC NULLS LAST, AddressType DESC NULLS LAST, rowguid DESC NULLS LAST, ModifiedDate DESC NULLS LAST) AS rn
        FROM bronze_customer_address b JOIN d_ca d USING (source_file)
    ) WHERE rn = 1
), f_ca AS (
    SELECT load_date,
            coalesce(CustomerID, -1) AS ca_CustomerID, CustomerID IS NULL AS nb_CustomerID,
            coalesce(AddressID, -1) AS ca_AddressID, AddressID IS NULL AS nb_AddressID,
            coalesce(AddressType, 'NA') AS ca_AddressType, AddressType IS NULL AS nb_AddressType,
            coalesce(rowguid, 'NA') AS ca_rowguid, rowguid IS NULL AS nb_rowguid,
            coalesce(ModifiedDate, TIMESTAMPTZ '1900-01-01 00:00:00+00') AS ca_ModifiedDate, ModifiedDate IS NULL AS nb_ModifiedDate
    FROM o_ca
),
d_p AS (
    SELECT load_date, arg_max(source_file, batch_ts) AS source_file FROM files
    WHERE table_name = 'bronze_product' AND batch_ts IS NOT NULL GROUP BY load_date
), o_p AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT d.load_date, b.*, row_number() OVER (PARTITION BY d.load_date, b.ProductID
            ORDER BY ModifiedDate DESC NULLS LAST, Name DESC NULLS LAST, ProductNumber DESC NULLS LAST, Color DESC NULLS LAST, StandardCost DESC NULLS LAST, ListPrice DESC NULLS LAST, Size DESC NULLS LAST, Weight DESC NULLS LAST, ProductCategoryID DESC NULLS LAST, ProductModelID DESC NULLS LAST, SellStartDate DESC NULLS LAST, SellEndDate DESC NULLS LAST, DiscontinuedDate DESC NULLS LAST, rowguid DESC NULLS LAST, ModifiedDate DESC NULLS LAST) AS rn
        FROM bronze_product b JOIN d_p d USING (source_file)
    ) WHERE rn = 1
), f_p AS (
    SELECT load_date,
            coalesce(ProductID, -1) AS p_ProductID, ProductID IS NULL AS nb_ProductID,
            coalesce(Name, 'NA') AS p_Name, Name IS NULL AS nb_Name,
            coalesce(ProductNumber, 'NA') AS p_ProductNumber, ProductNumber IS NULL AS nb_ProductNumber,
            coalesce(Color, 'NA') AS p_Color, Color IS NULL AS nb_Color,
            coalesce(StandardCost, -1) AS p_StandardCost, StandardCost IS NULL AS nb_StandardCost,
            coalesce(ListPrice, -1) AS p_ListPrice, ListPrice IS NULL AS nb_ListPrice,
            coalesce(Size, 'NA') AS p_Size, Size IS NULL AS nb_Size,
            coalesce(Weight, -1) AS p_Weight, Weight IS NULL AS nb_Weight,
            coalesce(ProductCategoryID, -1) AS p_ProductCategoryID, ProductCategoryID IS NULL AS nb_ProductCategoryID,
            coalesce(ProductModelID, -1) AS p_ProductModelID, ProductModelID IS NULL AS nb_ProductModelID,
            coalesce(SellStartDate, TIMESTAMPTZ '1900-01-01 00:00:00+00') AS p_SellStartDate, SellStartDate IS NULL AS nb_SellStartDate,
            coalesce(SellEndDate, TIMESTAMPTZ '1900-01-01 00:00:00+00') AS p_SellEndDate, SellEndDate IS NULL AS nb_SellEndDate,
            coalesce(DiscontinuedDate, TIMESTAMPTZ '1900-01-01 00:00:00+00') AS p_DiscontinuedDate, DiscontinuedDate IS NULL AS nb_DiscontinuedDate,
            coalesce(rowguid, 'NA') AS p_rowguid, rowguid IS NULL AS nb_rowguid,
            coalesce(ModifiedDate, TIMESTAMPTZ '1900-01-01 00:00:00+00') AS p_ModifiedDate, ModifiedDate IS NULL AS nb_ModifiedDate
    FROM o_p
),
d_pc AS (
    SELECT load_date, arg_max(source_file, batch_ts) AS source_file FROM files
    WHERE table_name = 'bronze_product_category' AND batch_ts IS NOT NULL GROUP BY load_date
), o_pc AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT d.load_date, b.*, row_number() OVER (PARTITION BY d.load_date, b.ProductCategoryID
            ORDER BY ModifiedDate DESC NULLS LAST, ParentProductCategoryID DESC NULLS LAST, Name DESC NULLS LAST, rowguid DESC NULLS LAST, ModifiedDate DESC NULLS LAST) AS rn
        FROM bronze_product_category b JOIN d_pc d USING (source_file)
    ) WHERE rn = 1
), f_pc AS (
    SELECT load_date,
            coalesce(ProductCategoryID, -1) AS pc_ProductCategoryID, ProductCategoryID IS NULL AS nb_ProductCategoryID,
            coalesce(ParentProductCategoryID, -1) AS pc_ParentProductCategoryID, ParentProductCategoryID IS NULL AS nb_ParentProductCategoryID,
            coalesce(Name, 'NA') AS pc_Name, Name IS NULL AS nb_Name,
            coalesce(rowguid, 'NA') AS pc_rowguid, rowguid IS NULL AS nb_rowguid,
            coalesce(ModifiedDate, TIMESTAMPTZ '1900-01-01 00:00:00+00') AS pc_ModifiedDate, ModifiedDate IS NULL AS nb_ModifiedDate
    FROM o_pc
),
d_pd AS (
    SELECT load_date, arg_max(source_file, batch_ts) AS source_file FROM files
    WHERE table_name = 'bronze_product_description' AND batch_ts IS NOT NULL GROUP BY load_date
), o_pd AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT d.load_date, b.*, row_number() OVER (PARTITION BY d.load_date, b.ProductDescriptionID
            ORDER BY ModifiedDate DESC NULLS LAST, Description DESC NULLS LAST, rowguid DESC NULLS LAST, ModifiedDate DESC NULLS LAST) AS rn
        FROM bronze_product_description b JOIN d_pd d USING (source_file)
    ) WHERE rn = 1
), f_pd AS (
    SELECT load_date,
            coalesce(ProductDescriptionID, -1) AS pd_ProductDescriptionID, ProductDescriptionID IS NULL AS nb_ProductDescriptionID,
            coalesce(Description, 'NA') AS pd_Description, Description IS NULL AS nb_Description,
            coalesce(rowguid, 'NA') AS pd_rowguid, rowguid IS NULL AS nb_rowguid,
            coalesce(ModifiedDate, TIMESTAMPTZ '1900-01-01 00:00:00+00') AS pd_ModifiedDate, ModifiedDate IS NULL AS nb_ModifiedDate
    FROM o_pd
),
d_pmpd AS (
    SELECT load_date, arg_max(source_file, batch_ts) AS source_file FROM files
    WHERE table_name = 'bronze_model_description' AND batch_ts IS NOT NULL GROUP BY load_date
), o_pmpd AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT d.load_date, b.*, row_number() OVER (PARTITION BY d.load_date, b.ProductModelID, b.ProductDescriptionID, b.Culture
            ORDER BY ModifiedDate DESC NULLS LAST, rowguid DESC NULLS LAST, ModifiedDate DESC NULLS LAST) AS rn
        FROM bronze_model_description b JOIN d_pmpd d USING (source_file)
    ) WHERE rn = 1
), f_pmpd AS (
    SELECT load_date,
            coalesce(ProductModelID, -1) AS pmpd_ProductModelID, ProductModelID IS NULL AS nb_ProductModelID,
            coalesce(ProductDescriptionID, -1) AS pmpd_ProductDescriptionID, ProductDescriptionID IS NULL AS nb_ProductDescriptionID,
            coalesce(Culture, 'NA') AS pmpd_Culture, Culture IS NULL AS nb_Culture,
            coalesce(rowguid, 'NA') AS pmpd_rowguid, rowguid IS NULL AS nb_rowguid,
            coalesce(ModifiedDate, TIMESTAMPTZ '1900-01-01 00:00:00+00') AS pmpd_ModifiedDate, ModifiedDate IS NULL AS nb_ModifiedDate
    FROM o_pmpd
),
d_soh AS (
    SELECT load_date, arg_max(source_file, batch_ts) AS source_file FROM files
    WHERE table_name = 'bronze_order_header' AND batch_ts IS NOT NULL GROUP BY load_date
), o_soh AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT d.load_date, b.*, row_number() OVER (PARTITION BY d.load_date, b.SalesOrderID
            ORDER BY ModifiedDate DESC NULLS LAST, RevisionNumber DESC NULLS LAST, OrderDate DESC NULLS LAST, DueDate DESC NULLS LAST, ShipDate DESC NULLS LAST, Status DESC NULLS LAST, OnlineOrderFlag DESC NULLS LAST, SalesOrderNumber DESC NULLS LAST, PurchaseOrderNumber DESC NULLS LAST, AccountNumber DESC NULLS LAST, CustomerID DESC NULLS LAST, ShipToAddressID DESC NULLS LAST, BillToAddressID DESC NULLS LAST, ShipMethod DESC NULLS LAST, CreditCardApprovalCode DESC NULLS LAST, SubTotal DESC NULLS LAST, TaxAmt DESC NULLS LAST, Freight DESC NULLS LAST, TotalDue DESC NULLS LAST, Comment DESC NULLS LAST, rowguid DESC NULLS LAST, ModifiedDate DESC NULLS LAST) AS rn
        FROM bronze_order_header b JOIN d_soh d USING (source_file)
    ) WHERE rn = 1
), f_soh AS (
    SELECT load_date,
            coalesce(SalesOrderID, -1) AS soh_SalesOrderID, SalesOrderID IS NULL AS nb_SalesOrderID,
            coalesce(RevisionNumber, -1) AS soh_RevisionNumber, RevisionNumber IS NULL AS nb_RevisionNumber,
            coalesce(OrderDate, TIMESTAMPTZ '1900-01-01 00:00:00+00') AS soh_OrderDate, OrderDate IS NULL AS nb_OrderDate,
            coalesce(DueDate, TIMESTAMPTZ '1900-01-01 00:00:00+00') AS soh_DueDate, DueDate IS NULL AS nb_DueDate,
            coalesce(ShipDate, TIMESTAMPTZ '1900-01-01 00:00:00+00') AS soh_ShipDate, ShipDate IS NULL AS nb_ShipDate,
            coalesce(Status, -1) AS soh_Status, Status IS NULL AS nb_Status,
            OnlineOrderFlag AS soh_OnlineOrderFlag, OnlineOrderFlag IS NULL AS nb_OnlineOrderFlag,
            coalesce(SalesOrderNumber, 'NA') AS soh_SalesOrderNumber, SalesOrderNumber IS NULL AS nb_SalesOrderNumber,
            coalesce(PurchaseOrderNumber, 'NA') AS soh_PurchaseOrderNumber, PurchaseOrderNumber IS NULL AS nb_PurchaseOrderNumber,
            coalesce(AccountNumber, 'NA') AS soh_AccountNumber, AccountNumber IS NULL AS nb_AccountNumber,
            coalesce(CustomerID, -1) AS soh_CustomerID, CustomerID IS NULL AS nb_CustomerID,
            coalesce(ShipToAddressID, -1) AS soh_ShipToAddressID, ShipToAddressID IS NULL AS nb_ShipToAddressID,
            coalesce(BillToAddressID, -1) AS soh_BillToAddressID, BillToAddressID IS NULL AS nb_BillToAddressID,
            coalesce(ShipMethod, 'NA') AS soh_ShipMethod, ShipMethod IS NULL AS nb_ShipMethod,
            coalesce(CreditCardApprovalCode, 'NA') AS soh_CreditCardApprovalCode, CreditCardApprovalCode IS NULL AS nb_CreditCardApprovalCode,
            coalesce(SubTotal, -1) AS soh_SubTotal, SubTotal IS NULL AS nb_SubTotal,
            coalesce(TaxAmt, -1) AS soh_TaxAmt, TaxAmt IS NULL AS nb_TaxAmt,
            coalesce(Freight, -1) AS soh_Freight, Freight IS NULL AS nb_Freight,
            coalesce(TotalDue, -1) AS soh_TotalDue, TotalDue IS NULL AS nb_TotalDue,
            coalesce(Comment, 'NA') AS soh_Comment, Comment IS NULL AS nb_Comment,
            coalesce(rowguid, 'NA') AS soh_rowguid, rowguid IS NULL AS nb_rowguid,
            coalesce(ModifiedDate, TIMESTAMPTZ '1900-01-01 00:00:00+00') AS soh_ModifiedDate, ModifiedDate IS NULL AS nb_ModifiedDate
    FROM o_soh
),
d_sod AS (
    SELECT load_date, arg_max(source_file, batch_ts) AS source_file FROM files
    WHERE table_name = 'bronze_order_detail' AND batch_ts IS NOT NULL GROUP BY load_date
), o_sod AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT d.load_date, b.*, row_number() OVER (PARTITION BY d.load_date, b.SalesOrderID, b.SalesOrderDetailID
            ORDER BY ModifiedDate DESC NULLS LAST, OrderQty DESC NULLS LAST, ProductID DESC NULLS LAST, UnitPrice DESC NULLS LAST, UnitPriceDiscount DESC NULLS LAST, LineTotal DESC NULLS LAST, rowguid DESC NULLS LAST, ModifiedDate DESC NULLS LAST) AS rn
        FROM bronze_order_detail b JOIN d_sod d USING (source_file)
    ) WHERE rn = 1
), f_sod AS (
    SELECT load_date,
            coalesce(SalesOrderID, -1) AS sod_SalesOrderID, SalesOrderID IS NULL AS nb_SalesOrderID,
            coalesce(SalesOrderDetailID, -1) AS sod_SalesOrderDetailID, SalesOrderDetailID IS NULL AS nb_SalesOrderDetailID,
            coalesce(OrderQty, -1) AS sod_OrderQty, OrderQty IS NULL AS nb_OrderQty,
            coalesce(ProductID, -1) AS sod_ProductID, ProductID IS NULL AS nb_ProductID,
            coalesce(UnitPrice, -1) AS sod_UnitPrice, UnitPrice IS NULL AS nb_UnitPrice,
            coalesce(UnitPriceDiscount, -1) AS sod_UnitPriceDiscount, UnitPriceDiscount IS NULL AS nb_UnitPriceDiscount,
            coalesce(LineTotal, -1) AS sod_LineTotal, LineTotal IS NULL AS nb_LineTotal,
            coalesce(rowguid, 'NA') AS sod_rowguid, rowguid IS NULL AS nb_rowguid,
            coalesce(ModifiedDate, TIMESTAMPTZ '1900-01-01 00:00:00+00') AS sod_ModifiedDate, ModifiedDate IS NULL AS nb_ModifiedDate
    FROM o_sod
)
SELECT 'Customer' AS source_name, load_date, 'c_CustomerID' AS column_name, CAST(min(CAST(c_CustomerID AS DOUBLE)) AS VARCHAR) AS min_value, CAST(max(CAST(c_CustomerID AS DOUBLE)) AS VARCHAR) AS max_value, count(DISTINCT CAST(c_CustomerID AS DOUBLE)) AS distinct_count, count(*) - count(c_CustomerID) AS null_count, stddev_samp(CAST(c_CustomerID AS DOUBLE)) AS std_dev, avg(CAST(c_CustomerID AS DOUBLE)) AS mean_value, sum(CAST(c_CustomerID AS DOUBLE)) AS sum_value, count(*) FILTER (WHERE nb_CustomerID) AS null_count_before_fill FROM f_c GROUP BY load_date
UNION ALL SELECT 'Customer', load_date, 'c_NameStyle', CAST(min(c_NameStyle) AS VARCHAR), CAST(max(c_NameStyle) AS VARCHAR), count(DISTINCT c_NameStyle), count(*) - count(c_NameStyle), NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, count(*) FILTER (WHERE nb_NameStyle) FROM f_c GROUP BY load_date
UNION ALL SELECT 'Customer', load_date, 'c_Title', CAST(min(c_Title) AS VARCHAR), CAST(max(c_Title) AS VARCHAR), count(DISTINCT c_Title), count(*) - count(c_Title), NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, count(*) FILTER (WHERE nb_Title) FROM f_c GROUP BY load_date
UNION ALL SELECT 'Customer', load_date, 'c_FirstName', CAST(min(c_FirstName) AS VARCHAR), CAST(max(c_FirstName) AS VARCHAR), count(DISTINCT c_FirstName), count(*) - count(c_FirstName), NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, count(*) FILTER (WHERE nb_FirstName) FROM f_c GROUP BY load_date
UNION ALL SELECT 'Customer', load_date, 'c_MiddleName', CAST(min(c_MiddleName) AS VARCHAR), CAST(max(c_MiddleName) AS VARCHAR), count(DISTINCT c_MiddleName), count(*) - count(c_MiddleName), NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, count(*) FILTER (WHERE nb_MiddleName) FROM f_c GROUP BY load_date
UNION ALL SELECT 'Customer', load_date, 'c_LastName', CAST(min(c_LastName) AS VARCHAR), CAST(max(c_LastName) AS VARCHAR), count(DISTINCT c_LastName), count(*) - count(c_LastName), NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, count(*) FILTER (WHERE nb_LastName) FROM f_c GROUP BY load_date
UNION ALL SELECT 'Customer', load_date, 'c_Suffix', CAST(min(c_Suffix) AS VARCHAR), CAST(max(c_Suffix) AS VARCHAR), count(DISTINCT c_Suffix), count(*) - count(c_Suffix), NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, count(*) FILTER (WHERE nb_Suffix) FROM f_c GROUP BY load_date
UNION ALL SELECT 'Customer', load_date, 'c_CompanyName', CAST(min(c_CompanyName) AS VARCHAR), CAST(max(c_CompanyName) AS VARCHAR), count(DISTINCT c_CompanyName), count(*) - count(c_CompanyName), NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, count(*) FILTER (WHERE nb_CompanyName) FROM f_c GROUP BY load_date
UNION ALL SELECT 'Customer', load_date, 'c_SalesPerson', CAST(min(c_SalesPerson) AS VARCHAR), CAST(max(c_SalesPerson) AS VARCHAR), count(DISTINCT c_SalesPerson), count(*) - count(c_SalesPerson), NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, count(*) FILTER (WHERE nb_SalesPerson) FROM f_c GROUP BY load_date
UNION ALL SELECT 'Customer', load_date, 'c_EmailAddress', CAST(min(c_EmailAddress) AS VARCHAR), CAST(max(c_EmailAddress) AS VARCHAR), count(DISTINCT c_EmailAddress), count(*) - count(c_EmailAddress), NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, count(*) FILTER (WHERE nb_EmailAddress) FROM f_c GROUP BY load_date
UNION ALL SELECT 'Customer', load_date, 'c_Phone', CAST(min(c_Phone) AS VARCHAR), CAST(max(c_Phone) AS VARCHAR), count(DISTINCT c_Phone), count(*) - count(c_Phone), NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, count(*) FILTER (WHERE nb_Phone) FROM f_c GROUP BY load_date
UNION ALL SELECT 'Customer', load_date, 'c_PasswordHash', CAST(min(c_PasswordHash) AS VARCHAR), CAST(max(c_PasswordHash) AS VARCHAR), count(DISTINCT c_PasswordHash), count(*) - count(c_PasswordHash), NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, count(*) FILTER (WHERE nb_PasswordHash) FROM f_c GROUP BY load_date
UNION ALL SELECT 'Customer', load_date, 'c_PasswordSalt', CAST(min(c_PasswordSalt) AS VARCHAR), CAST(max(c_PasswordSalt) AS VARCHAR), count(DISTINCT c_PasswordSalt), count(*) - count(c_PasswordSalt), NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, count(*) FILTER (WHERE nb_PasswordSalt) FROM f_c GROUP BY load_date
UNION ALL SELECT 'Customer', load_date, 'c_rowguid', CAST(min(c_rowguid) AS VARCHAR), CAST(max(c_rowguid) AS VARCHAR), count(DISTINCT c_rowguid), count(*) - count(c_rowguid), NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, count(*) FILTER (WHERE nb_rowguid) FROM f_c GROUP BY load_date
UNION ALL SELECT 'Customer', load_date, 'c_ModifiedDate', strftime(min(CAST(c_ModifiedDate AS DATE)), '%Y-%m-%d'), strftime(max(CAST(c_ModifiedDate AS DATE)), '%Y-%m-%d'), count(DISTINCT CAST(c_ModifiedDate AS DATE)), count(*) - count(c_ModifiedDate), NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, count(*) FILTER (WHERE nb_ModifiedDate) FROM f_c GROUP BY load_date
UNION ALL SELECT 'Address' AS source_name, load_date, 'a_AddressID' AS column_name, CAST(min(CAST(a_AddressID AS DOUBLE)) AS VARCHAR) AS min_value, CAST(max(CAST(a_AddressID AS DOUBLE)) AS VARCHAR) AS max_value, count(DISTINCT CAST(a_AddressID AS DOUBLE)) AS distinct_count, count(*) - count(a_AddressID) AS null_count, stddev_samp(CAST(a_AddressID AS DOUBLE)) AS std_dev, avg(CAST(a_AddressID AS DOUBLE)) AS mean_value, sum(CAST(a_AddressID AS DOUBLE)) AS sum_value, count(*) FILTER (WHERE nb_AddressID) AS null_count_before_fill FROM f_a GROUP BY load_date
UNION ALL SELECT 'Address', load_date, 'a_AddressLine1', CAST(min(a_AddressLine1) AS VARCHAR), CAST(max(a_AddressLine1) AS VARCHAR), count(DISTINCT a_AddressLine1), count(*) - count(a_AddressLine1), NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, count(*) FILTER (WHERE nb_AddressLine1) FROM f_a GROUP BY load_date
UNION ALL SELECT 'Address', load_date, 'a_AddressLine2', CAST(min(a_AddressLine2) AS VARCHAR), CAST(max(a_AddressLine2) AS VARCHAR), count(DISTINCT a_AddressLine2), count(*) - count(a_AddressLine2), NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, count(*) FILTER (WHERE nb_AddressLine2) FROM f_a GROUP BY load_date
UNION ALL SELECT 'Address', load_date, 'a_City', CAST(min(a_City) AS VARCHAR), CAST(max(a_City) AS VARCHAR), count(DISTINCT a_City), count(*) - count(a_City), NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, count(*) FILTER (WHERE nb_City) FROM f_a GROUP BY load_date
UNION ALL SELECT 'Address', load_date, 'a_StateProvince', CAST(min(a_StateProvince) AS VARCHAR), CAST(max(a_StateProvince) AS VARCHAR), count(DISTINCT a_StateProvince), count(*) - count(a_StateProvince), NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, count(*) FILTER (WHERE nb_StateProvince) FROM f_a GROUP BY load_date
UNION ALL SELECT 'Address', load_date, 'a_CountryRegion', CAST(min(a_CountryRegion) AS VARCHAR), CAST(max(a_CountryRegion) AS VARCHAR), count(DISTINCT a_CountryRegion), count(*) - count(a_CountryRegion), NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, count(*) FILTER (WHERE nb_CountryRegion) FROM f_a GROUP BY load_date
UNION ALL SELECT 'Address', load_date, 'a_PostalCode', CAST(min(a_PostalCode) AS VARCHAR), CAST(max(a_PostalCode) AS VARCHAR), count(DISTINCT a_PostalCode), count(*) - count(a_PostalCode), NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, count(*) FILTER (WHERE nb_PostalCode) FROM f_a GROUP BY load_date
UNION ALL SELECT 'Address', load_date, 'a_rowguid', CAST(min(a_rowguid) AS VARCHAR), CAST(max(a_rowguid) AS VARCHAR), count(DISTINCT a_rowguid), count(*) - count(a_rowguid), NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, count(*) FILTER (WHERE nb_rowguid) FROM f_a GROUP BY load_date
UNION ALL SELECT 'Address', load_date, 'a_ModifiedDate', strftime(min(CAST(a_ModifiedDate AS DATE)), '%Y-%m-%d'), strftime(max(CAST(a_ModifiedDate AS DATE)), '%Y-%m-%d'), count(DISTINCT CAST(a_ModifiedDate AS DATE)), count(*) - count(a_ModifiedDate), NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, count(*) FILTER (WHERE nb_ModifiedDate) FROM f_a GROUP BY load_date
UNION ALL SELECT 'CustomerAddress' AS source_name, load_date, 'ca_CustomerID' AS column_name, CAST(min(CAST(ca_CustomerID AS DOUBLE)) AS VARCHAR) AS min_value, CAST(max(CAST(ca_CustomerID AS DOUBLE)) AS VARCHAR) AS max_value, count(DISTINCT CAST(ca_CustomerID AS DOUBLE)) AS distinct_count, count(*) - count(ca_CustomerID) AS null_count, stddev_samp(CAST(ca_CustomerID AS DOUBLE)) AS std_dev, avg(CAST(ca_CustomerID AS DOUBLE)) AS mean_value, sum(CAST(ca_CustomerID AS DOUBLE)) AS sum_value, count(*) FILTER (WHERE nb_CustomerID) AS null_count_before_fill FROM f_ca GROUP BY load_date
UNION ALL SELECT 'CustomerAddress' AS source_name, load_date, 'ca_AddressID' AS column_name, CAST(min(CAST(ca_AddressID AS DOUBLE)) AS VARCHAR) AS min_value, CAST(max(CAST(ca_AddressID AS DOUBLE)) AS VARCHAR) AS max_value, count(DISTINCT CAST(ca_AddressID AS DOUBLE)) AS distinct_count, count(*) - count(ca_AddressID) AS null_count, stddev_samp(CAST(ca_AddressID AS DOUBLE)) AS std_dev, avg(CAST(ca_AddressID AS DOUBLE)) AS mean_value, sum(CAST(ca_AddressID AS DOUBLE)) AS sum_value, count(*) FILTER (WHERE nb_AddressID) AS null_count_before_fill FROM f_ca GROUP BY load_date
UNION ALL SELECT 'CustomerAddress', load_date, 'ca_AddressType', CAST(min(ca_AddressType) AS VARCHAR), CAST(max(ca_AddressType) AS VARCHAR), count(DISTINCT ca_AddressType), count(*) - count(ca_AddressType), NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, count(*) FILTER (WHERE nb_AddressType) FROM f_ca GROUP BY load_date
UNION ALL SELECT 'CustomerAddress', load_date, 'ca_rowguid', CAST(min(ca_rowguid) AS VARCHAR), CAST(max(ca_rowguid) AS VARCHAR), count(DISTINCT ca_rowguid), count(*) - count(ca_rowguid), NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, count(*) FILTER (WHERE nb_rowguid) FROM f_ca GROUP BY load_date
UNION ALL SELECT 'CustomerAddress', load_date, 'ca_ModifiedDate', strftime(min(CAST(ca_ModifiedDate AS DATE)), '%Y-%m-%d'), strftime(max(CAST(ca_ModifiedDate AS DATE)), '%Y-%m-%d'), count(DISTINCT CAST(ca_ModifiedDate AS DATE)), count(*) - count(ca_ModifiedDate), NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, count(*) FILTER (WHERE nb_ModifiedDate) FROM f_ca GROUP BY load_date
UNION ALL SELECT 'Product' AS source_name, load_date, 'p_ProductID' AS column_name, CAST(min(CAST(p_ProductID AS DOUBLE)) AS VARCHAR) AS min_value, CAST(max(CAST(p_ProductID AS DOUBLE)) AS VARCHAR) AS max_value, count(DISTINCT CAST(p_ProductID AS DOUBLE)) AS distinct_count, count(*) - count(p_ProductID) AS null_count, stddev_samp(CAST(p_ProductID AS DOUBLE)) AS std_dev, avg(CAST(p_ProductID AS DOUBLE)) AS mean_value, sum(CAST(p_ProductID AS DOUBLE)) AS sum_value, count(*) FILTER (WHERE nb_ProductID) AS null_count_before_fill FROM f_p GROUP BY load_date
UNION ALL SELECT 'Product', load_date, 'p_Name', CAST(min(p_Name) AS VARCHAR), CAST(max(p_Name) AS VARCHAR), count(DISTINCT p_Name), count(*) - count(p_Name), NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, count(*) FILTER (WHERE nb_Name) FROM f_p GROUP BY load_date
UNION ALL SELECT 'Product', load_date, 'p_ProductNumber', CAST(min(p_ProductNumber) AS VARCHAR), CAST(max(p_ProductNumber) AS VARCHAR), count(DISTINCT p_ProductNumber), count(*) - count(p_ProductNumber), NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, count(*) FILTER (WHERE nb_ProductNumber) FROM f_p GROUP BY load_date
UNION ALL SELECT 'Product', load_date, 'p_Color', CAST(min(p_Color) AS VARCHAR), CAST(max(p_Color) AS VARCHAR), count(DISTINCT p_Color), count(*) - count(p_Color), NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, count(*) FILTER (WHERE nb_Color) FROM f_p GROUP BY load_date
UNION ALL SELECT 'Product' AS source_name, load_date, 'p_StandardCost' AS column_name, CAST(min(CAST(p_StandardCost AS DOUBLE)) AS VARCHAR) AS min_value, CAST(max(CAST(p_StandardCost AS DOUBLE)) AS VARCHAR) AS max_value, count(DISTINCT CAST(p_StandardCost AS DOUBLE)) AS distinct_count, count(*) - count(p_StandardCost) AS null_count, stddev_samp(CAST(p_StandardCost AS DOUBLE)) AS std_dev, avg(CAST(p_StandardCost AS DOUBLE)) AS mean_value, sum(CAST(p_StandardCost AS DOUBLE)) AS sum_value, count(*) FILTER (WHERE nb_StandardCost) AS null_count_before_fill FROM f_p GROUP BY load_date
UNION ALL SELECT 'Product' AS source_name, load_date, 'p_ListPrice' AS column_name, CAST(min(CAST(p_ListPrice AS DOUBLE)) AS VARCHAR) AS min_value, CAST(max(CAST(p_ListPrice AS DOUBLE)) AS VARCHAR) AS max_value, count(DISTINCT CAST(p_ListPrice AS DOUBLE)) AS distinct_count, count(*) - count(p_ListPrice) AS null_count, stddev_samp(CAST(p_ListPrice AS DOUBLE)) AS std_dev, avg(CAST(p_ListPrice AS DOUBLE)) AS mean_value, sum(CAST(p_ListPrice AS DOUBLE)) AS sum_value, count(*) FILTER (WHERE nb_ListPrice) AS null_count_before_fill FROM f_p GROUP BY load_date
UNION ALL SELECT 'Product', load_date, 'p_Size', CAST(min(p_Size) AS VARCHAR), CAST(max(p_Size) AS VARCHAR), count(DISTINCT p_Size), count(*) - count(p_Size), NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, count(*) FILTER (WHERE nb_Size) FROM f_p GROUP BY load_date
UNION ALL SELECT 'Product' AS source_name, load_date, 'p_Weight' AS column_name, CAST(min(CAST(p_Weight AS DOUBLE)) AS VARCHAR) AS min_value, CAST(max(CAST(p_Weight AS DOUBLE)) AS VARCHAR) AS max_value, count(DISTINCT CAST(p_Weight AS DOUBLE)) AS distinct_count, count(*) - count(p_Weight) AS null_count, stddev_samp(CAST(p_Weight AS DOUBLE)) AS std_dev, avg(CAST(p_Weight AS DOUBLE)) AS mean_value, sum(CAST(p_Weight AS DOUBLE)) AS sum_value, count(*) FILTER (WHERE nb_Weight) AS null_count_before_fill FROM f_p GROUP BY load_date
UNION ALL SELECT 'Product' AS source_name, load_date, 'p_ProductCategoryID' AS column_name, CAST(min(CAST(p_ProductCategoryID AS DOUBLE)) AS VARCHAR) AS min_value, CAST(max(CAST(p_ProductCategoryID AS DOUBLE)) AS VARCHAR) AS max_value, count(DISTINCT CAST(p_ProductCategoryID AS DOUBLE)) AS distinct_count, count(*) - count(p_ProductCategoryID) AS null_count, stddev_samp(CAST(p_ProductCategoryID AS DOUBLE)) AS std_dev, avg(CAST(p_ProductCategoryID AS DOUBLE)) AS mean_value, sum(CAST(p_ProductCategoryID AS DOUBLE)) AS sum_value, count(*) FILTER (WHERE nb_ProductCategoryID) AS null_count_before_fill FROM f_p GROUP BY load_date
UNION ALL SELECT 'Product' AS source_name, load_date, 'p_ProductModelID' AS column_name, CAST(min(CAST(p_ProductModelID AS DOUBLE)) AS VARCHAR) AS min_value, CAST(max(CAST(p_ProductModelID AS DOUBLE)) AS VARCHAR) AS max_value, count(DISTINCT CAST(p_ProductModelID AS DOUBLE)) AS distinct_count, count(*) - count(p_ProductModelID) AS null_count, stddev_samp(CAST(p_ProductModelID AS DOUBLE)) AS std_dev, avg(CAST(p_ProductModelID AS DOUBLE)) AS mean_value, sum(CAST(p_ProductModelID AS DOUBLE)) AS sum_value, count(*) FILTER (WHERE nb_ProductModelID) AS null_count_before_fill FROM f_p GROUP BY load_date
UNION ALL SELECT 'Product', load_date, 'p_SellStartDate', strftime(min(CAST(p_SellStartDate AS DATE)), '%Y-%m-%d'), strftime(max(CAST(p_SellStartDate AS DATE)), '%Y-%m-%d'), count(DISTINCT CAST(p_SellStartDate AS DATE)), count(*) - count(p_SellStartDate), NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, count(*) FILTER (WHERE nb_SellStartDate) FROM f_p GROUP BY load_date
UNION ALL SELECT 'Product', load_date, 'p_SellEndDate', strftime(min(CAST(p_SellEndDate AS DATE)), '%Y-%m-%d'), strftime(max(CAST(p_SellEndDate AS DATE)), '%Y-%m-%d'), count(DISTINCT CAST(p_SellEndDate AS DATE)), count(*) - count(p_SellEndDate), NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, count(*) FILTER (WHERE nb_SellEndDate) FROM f_p GROUP BY load_date
UNION ALL SELECT 'Product', load_date, 'p_DiscontinuedDate', strftime(min(CAST(p_DiscontinuedDate AS DATE)), '%Y-%m-%d'), strftime(max(CAST(p_DiscontinuedDate AS DATE)), '%Y-%m-%d'), count(DISTINCT CAST(p_DiscontinuedDate AS DATE)), count(*) - count(p_DiscontinuedDate), NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, count(*) FILTER (WHERE nb_DiscontinuedDate) FROM f_p GROUP BY load_date
UNION ALL SELECT 'Product', load_date, 'p_rowguid', CAST(min(p_rowguid) AS VARCHAR), CAST(max(p_rowguid) AS VARCHAR), count(DISTINCT p_rowguid), count(*) - count(p_rowguid), NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, count(*) FILTER (WHERE nb_rowguid) FROM f_p GROUP BY load_date
UNION ALL SELECT 'Product', load_date, 'p_ModifiedDate', strftime(min(CAST(p_ModifiedDate AS DATE)), '%Y-%m-%d'), strftime(max(CAST(p_ModifiedDate AS DATE)), '%Y-%m-%d'), count(DISTINCT CAST(p_ModifiedDate AS DATE)), count(*) - count(p_ModifiedDate), NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, count(*) FILTER (WHERE nb_ModifiedDate) FROM f_p GROUP BY load_date
UNION ALL SELECT 'ProductCategory' AS source_name, load_date, 'pc_ProductCategoryID' AS column_name, CAST(min(CAST(pc_ProductCategoryID AS DOUBLE)) AS VARCHAR) AS min_value, CAST(max(CAST(pc_ProductCategoryID AS DOUBLE)) AS VARCHAR) AS max_value, count(DISTINCT CAST(pc_ProductCategoryID AS DOUBLE)) AS distinct_count, count(*) - count(pc_ProductCategoryID) AS null_count, stddev_samp(CAST(pc_ProductCategoryID AS DOUBLE)) AS std_dev, avg(CAST(pc_ProductCategoryID AS DOUBLE)) AS mean_value, sum(CAST(pc_ProductCategoryID AS DOUBLE)) AS sum_value, count(*) FILTER (WHERE nb_ProductCategoryID) AS null_count_before_fill FROM f_pc GROUP BY load_date
UNION ALL SELECT 'ProductCategory' AS source_name, load_date, 'pc_ParentProductCategoryID' AS column_name, CAST(min(CAST(pc_ParentProductCategoryID AS DOUBLE)) AS VARCHAR) AS min_value, CAST(max(CAST(pc_ParentProductCategoryID AS DOUBLE)) AS VARCHAR) AS max_value, count(DISTINCT CAST(pc_ParentProductCategoryID AS DOUBLE)) AS distinct_count, count(*) - count(pc_ParentProductCategoryID) AS null_count, stddev_samp(CAST(pc_ParentProductCategoryID AS DOUBLE)) AS std_dev, avg(CAST(pc_ParentProductCategoryID AS DOUBLE)) AS mean_value, sum(CAST(pc_ParentProductCategoryID AS DOUBLE)) AS sum_value, count(*) FILTER (WHERE nb_ParentProductCategoryID) AS null_count_before_fill FROM f_pc GROUP BY load_date
UNION ALL SELECT 'ProductCategory', load_date, 'pc_Name', CAST(min(pc_Name) AS VARCHAR), CAST(max(pc_Name) AS VARCHAR), count(DISTINCT pc_Name), count(*) - count(pc_Name), NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, count(*) FILTER (WHERE nb_Name) FROM f_pc GROUP BY load_date
UNION ALL SELECT 'ProductCategory', load_date, 'pc_rowguid', CAST(min(pc_rowguid) AS VARCHAR), CAST(max(pc_rowguid) AS VARCHAR), count(DISTINCT pc_rowguid), count(*) - count(pc_rowguid), NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, count(*) FILTER (WHERE nb_rowguid) FROM f_pc GROUP BY load_date
UNION ALL SELECT 'ProductCategory', load_date, 'pc_ModifiedDate', strftime(min(CAST(pc_ModifiedDate AS DATE)), '%Y-%m-%d'), strftime(max(CAST(pc_ModifiedDate AS DATE)), '%Y-%m-%d'), count(DISTINCT CAST(pc_ModifiedDate AS DATE)), count(*) - count(pc_ModifiedDate), NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, count(*) FILTER (WHERE nb_ModifiedDate) FROM f_pc GROUP BY load_date
UNION ALL SELECT 'ProductDescription' AS source_name, load_date, 'pd_ProductDescriptionID' AS column_name, CAST(min(CAST(pd_ProductDescriptionID AS DOUBLE)) AS VARCHAR) AS min_value, CAST(max(CAST(pd_ProductDescriptionID AS DOUBLE)) AS VARCHAR) AS max_value, count(DISTINCT CAST(pd_ProductDescriptionID AS DOUBLE)) AS distinct_count, count(*) - count(pd_ProductDescriptionID) AS null_count, stddev_samp(CAST(pd_ProductDescriptionID AS DOUBLE)) AS std_dev, avg(CAST(pd_ProductDescriptionID AS DOUBLE)) AS mean_value, sum(CAST(pd_ProductDescriptionID AS DOUBLE)) AS sum_value, count(*) FILTER (WHERE nb_ProductDescriptionID) AS null_count_before_fill FROM f_pd GROUP BY load_date
UNION ALL SELECT 'ProductDescription', load_date, 'pd_Description', CAST(min(pd_Description) AS VARCHAR), CAST(max(pd_Description) AS VARCHAR), count(DISTINCT pd_Description), count(*) - count(pd_Description), NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, count(*) FILTER (WHERE nb_Description) FROM f_pd GROUP BY load_date
UNION ALL SELECT 'ProductDescription', load_date, 'pd_rowguid', CAST(min(pd_rowguid) AS VARCHAR), CAST(max(pd_rowguid) AS VARCHAR), count(DISTINCT pd_rowguid), count(*) - count(pd_rowguid), NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, count(*) FILTER (WHERE nb_rowguid) FROM f_pd GROUP BY load_date
UNION ALL SELECT 'ProductDescription', load_date, 'pd_ModifiedDate', strftime(min(CAST(pd_ModifiedDate AS DATE)), '%Y-%m-%d'), strftime(max(CAST(pd_ModifiedDate AS DATE)), '%Y-%m-%d'), count(DISTINCT CAST(pd_ModifiedDate AS DATE)), count(*) - count(pd_ModifiedDate), NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, count(*) FILTER (WHERE nb_ModifiedDate) FROM f_pd GROUP BY load_date
UNION ALL SELECT 'ProductModelProductDescription' AS source_name, load_date, 'pmpd_ProductModelID' AS column_name, CAST(min(CAST(pmpd_ProductModelID AS DOUBLE)) AS VARCHAR) AS min_value, CAST(max(CAST(pmpd_ProductModelID AS DOUBLE)) AS VARCHAR) AS max_value, count(DISTINCT CAST(pmpd_ProductModelID AS DOUBLE)) AS distinct_count, count(*) - count(pmpd_ProductModelID) AS null_count, stddev_samp(CAST(pmpd_ProductModelID AS DOUBLE)) AS std_dev, avg(CAST(pmpd_ProductModelID AS DOUBLE)) AS mean_value, sum(CAST(pmpd_ProductModelID AS DOUBLE)) AS sum_value, count(*) FILTER (WHERE nb_ProductModelID) AS null_count_before_fill FROM f_pmpd GROUP BY load_date
UNION ALL SELECT 'ProductModelProductDescription' AS source_name, load_date, 'pmpd_ProductDescriptionID' AS column_name, CAST(min(CAST(pmpd_ProductDescriptionID AS DOUBLE)) AS VARCHAR) AS min_value, CAST(max(CAST(pmpd_ProductDescriptionID AS DOUBLE)) AS VARCHAR) AS max_value, count(DISTINCT CAST(pmpd_ProductDescriptionID AS DOUBLE)) AS distinct_count, count(*) - count(pmpd_ProductDescriptionID) AS null_count, stddev_samp(CAST(pmpd_ProductDescriptionID AS DOUBLE)) AS std_dev, avg(CAST(pmpd_ProductDescriptionID AS DOUBLE)) AS mean_value, sum(CAST(pmpd_ProductDescriptionID AS DOUBLE)) AS sum_value, count(*) FILTER (WHERE nb_ProductDescriptionID) AS null_count_before_fill FROM f_pmpd GROUP BY load_date
UNION ALL SELECT 'ProductModelProductDescription', load_date, 'pmpd_Culture', CAST(min(pmpd_Culture) AS VARCHAR), CAST(max(pmpd_Culture) AS VARCHAR), count(DISTINCT pmpd_Culture), count(*) - count(pmpd_Culture), NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, count(*) FILTER (WHERE nb_Culture) FROM f_pmpd GROUP BY load_date
UNION ALL SELECT 'ProductModelProductDescription', load_date, 'pmpd_rowguid', CAST(min(pmpd_rowguid) AS VARCHAR), CAST(max(pmpd_rowguid) AS VARCHAR), count(DISTINCT pmpd_rowguid), count(*) - count(pmpd_rowguid), NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, count(*) FILTER (WHERE nb_rowguid) FROM f_pmpd GROUP BY load_date
UNION ALL SELECT 'ProductModelProductDescription', load_date, 'pmpd_ModifiedDate', strftime(min(CAST(pmpd_ModifiedDate AS DATE)), '%Y-%m-%d'), strftime(max(CAST(pmpd_ModifiedDate AS DATE)), '%Y-%m-%d'), count(DISTINCT CAST(pmpd_ModifiedDate AS DATE)), count(*) - count(pmpd_ModifiedDate), NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, count(*) FILTER (WHERE nb_ModifiedDate) FROM f_pmpd GROUP BY load_date
UNION ALL SELECT 'SalesOrderHeader' AS source_name, load_date, 'soh_SalesOrderID' AS column_name, CAST(min(CAST(soh_SalesOrderID AS DOUBLE)) AS VARCHAR) AS min_value, CAST(max(CAST(soh_SalesOrderID AS DOUBLE)) AS VARCHAR) AS max_value, count(DISTINCT CAST(soh_SalesOrderID AS DOUBLE)) AS distinct_count, count(*) - count(soh_SalesOrderID) AS null_count, stddev_samp(CAST(soh_SalesOrderID AS DOUBLE)) AS std_dev, avg(CAST(soh_SalesOrderID AS DOUBLE)) AS mean_value, sum(CAST(soh_SalesOrderID AS DOUBLE)) AS sum_value, count(*) FILTER (WHERE nb_SalesOrderID) AS null_count_before_fill FROM f_soh GROUP BY load_date
UNION ALL SELECT 'SalesOrderHeader' AS source_name, load_date, 'soh_RevisionNumber' AS column_name, CAST(min(CAST(soh_RevisionNumber AS DOUBLE)) AS VARCHAR) AS min_value, CAST(max(CAST(soh_RevisionNumber AS DOUBLE)) AS VARCHAR) AS max_value, count(DISTINCT CAST(soh_RevisionNumber AS DOUBLE)) AS distinct_count, count(*) - count(soh_RevisionNumber) AS null_count, stddev_samp(CAST(soh_RevisionNumber AS DOUBLE)) AS std_dev, avg(CAST(soh_RevisionNumber AS DOUBLE)) AS mean_value, sum(CAST(soh_RevisionNumber AS DOUBLE)) AS sum_value, count(*) FILTER (WHERE nb_RevisionNumber) AS null_count_before_fill FROM f_soh GROUP BY load_date
UNION ALL SELECT 'SalesOrderHeader', load_date, 'soh_OrderDate', strftime(min(CAST(soh_OrderDate AS DATE)), '%Y-%m-%d'), strftime(max(CAST(soh_OrderDate AS DATE)), '%Y-%m-%d'), count(DISTINCT CAST(soh_OrderDate AS DATE)), count(*) - count(soh_OrderDate), NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, count(*) FILTER (WHERE nb_OrderDate) FROM f_soh GROUP BY load_date
UNION ALL SELECT 'SalesOrderHeader', load_date, 'soh_DueDate', strftime(min(CAST(soh_DueDate AS DATE)), '%Y-%m-%d'), strftime(max(CAST(soh_DueDate AS DATE)), '%Y-%m-%d'), count(DISTINCT CAST(soh_DueDate AS DATE)), count(*) - count(soh_DueDate), NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, count(*) FILTER (WHERE nb_DueDate) FROM f_soh GROUP BY load_date
UNION ALL SELECT 'SalesOrderHeader', load_date, 'soh_ShipDate', strftime(min(CAST(soh_ShipDate AS DATE)), '%Y-%m-%d'), strftime(max(CAST(soh_ShipDate AS DATE)), '%Y-%m-%d'), count(DISTINCT CAST(soh_ShipDate AS DATE)), count(*) - count(soh_ShipDate), NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, count(*) FILTER (WHERE nb_ShipDate) FROM f_soh GROUP BY load_date
UNION ALL SELECT 'SalesOrderHeader' AS source_name, load_date, 'soh_Status' AS column_name, CAST(min(CAST(soh_Status AS DOUBLE)) AS VARCHAR) AS min_value, CAST(max(CAST(soh_Status AS DOUBLE)) AS VARCHAR) AS max_value, count(DISTINCT CAST(soh_Status AS DOUBLE)) AS distinct_count, count(*) - count(soh_Status) AS null_count, stddev_samp(CAST(soh_Status AS DOUBLE)) AS std_dev, avg(CAST(soh_Status AS DOUBLE)) AS mean_value, sum(CAST(soh_Status AS DOUBLE)) AS sum_value, count(*) FILTER (WHERE nb_Status) AS null_count_before_fill FROM f_soh GROUP BY load_date
UNION ALL SELECT 'SalesOrderHeader', load_date, 'soh_OnlineOrderFlag', CAST(min(soh_OnlineOrderFlag) AS VARCHAR), CAST(max(soh_OnlineOrderFlag) AS VARCHAR), count(DISTINCT soh_OnlineOrderFlag), count(*) - count(soh_OnlineOrderFlag), NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, count(*) FILTER (WHERE nb_OnlineOrderFlag) FROM f_soh GROUP BY load_date
UNION ALL SELECT 'SalesOrderHeader', load_date, 'soh_SalesOrderNumber', CAST(min(soh_SalesOrderNumber) AS VARCHAR), CAST(max(soh_SalesOrderNumber) AS VARCHAR), count(DISTINCT soh_SalesOrderNumber), count(*) - count(soh_SalesOrderNumber), NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, count(*) FILTER (WHERE nb_SalesOrderNumber) FROM f_soh GROUP BY load_date
UNION ALL SELECT 'SalesOrderHeader', load_date, 'soh_PurchaseOrderNumber', CAST(min(soh_PurchaseOrderNumber) AS VARCHAR), CAST(max(soh_PurchaseOrderNumber) AS VARCHAR), count(DISTINCT soh_PurchaseOrderNumber), count(*) - count(soh_PurchaseOrderNumber), NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, count(*) FILTER (WHERE nb_PurchaseOrderNumber) FROM f_soh GROUP BY load_date
UNION ALL SELECT 'SalesOrderHeader', load_date, 'soh_AccountNumber', CAST(min(soh_AccountNumber) AS VARCHAR), CAST(max(soh_AccountNumber) AS VARCHAR), count(DISTINCT soh_AccountNumber), count(*) - count(soh_AccountNumber), NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, count(*) FILTER (WHERE nb_AccountNumber) FROM f_soh GROUP BY load_date
UNION ALL SELECT 'SalesOrderHeader' AS source_name, load_date, 'soh_CustomerID' AS column_name, CAST(min(CAST(soh_CustomerID AS DOUBLE)) AS VARCHAR) AS min_value, CAST(max(CAST(soh_CustomerID AS DOUBLE)) AS VARCHAR) AS max_value, count(DISTINCT CAST(soh_CustomerID AS DOUBLE)) AS distinct_count, count(*) - count(soh_CustomerID) AS null_count, stddev_samp(CAST(soh_CustomerID AS DOUBLE)) AS std_dev, avg(CAST(soh_CustomerID AS DOUBLE)) AS mean_value, sum(CAST(soh_CustomerID AS DOUBLE)) AS sum_value, count(*) FILTER (WHERE nb_CustomerID) AS null_count_before_fill FROM f_soh GROUP BY load_date
UNION ALL SELECT 'SalesOrderHeader' AS source_name, load_date, 'soh_ShipToAddressID' AS column_name, CAST(min(CAST(soh_ShipToAddressID AS DOUBLE)) AS VARCHAR) AS min_value, CAST(max(CAST(soh_ShipToAddressID AS DOUBLE)) AS VARCHAR) AS max_value, count(DISTINCT CAST(soh_ShipToAddressID AS DOUBLE)) AS distinct_count, count(*) - count(soh_ShipToAddressID) AS null_count, stddev_samp(CAST(soh_ShipToAddressID AS DOUBLE)) AS std_dev, avg(CAST(soh_ShipToAddressID AS DOUBLE)) AS mean_value, sum(CAST(soh_ShipToAddressID AS DOUBLE)) AS sum_value, count(*) FILTER (WHERE nb_ShipToAddressID) AS null_count_before_fill FROM f_soh GROUP BY load_date
UNION ALL SELECT 'SalesOrderHeader' AS source_name, load_date, 'soh_BillToAddressID' AS column_name, CAST(min(CAST(soh_BillToAddressID AS DOUBLE)) AS VARCHAR) AS min_value, CAST(max(CAST(soh_BillToAddressID AS DOUBLE)) AS VARCHAR) AS max_value, count(DISTINCT CAST(soh_BillToAddressID AS DOUBLE)) AS distinct_count, count(*) - count(soh_BillToAddressID) AS null_count, stddev_samp(CAST(soh_BillToAddressID AS DOUBLE)) AS std_dev, avg(CAST(soh_BillToAddressID AS DOUBLE)) AS mean_value, sum(CAST(soh_BillToAddressID AS DOUBLE)) AS sum_value, count(*) FILTER (WHERE nb_BillToAddressID) AS null_count_before_fill FROM f_soh GROUP BY load_date
UNION ALL SELECT 'SalesOrderHeader', load_date, 'soh_ShipMethod', CAST(min(soh_ShipMethod) AS VARCHAR), CAST(max(soh_ShipMethod) AS VARCHAR), count(DISTINCT soh_ShipMethod), count(*) - count(soh_ShipMethod), NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, count(*) FILTER (WHERE nb_ShipMethod) FROM f_soh GROUP BY load_date
UNION ALL SELECT 'SalesOrderHeader', load_date, 'soh_CreditCardApprovalCode', CAST(min(soh_CreditCardApprovalCode) AS VARCHAR), CAST(max(soh_CreditCardApprovalCode) AS VARCHAR), count(DISTINCT soh_CreditCardApprovalCode), count(*) - count(soh_CreditCardApprovalCode), NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, count(*) FILTER (WHERE nb_CreditCardApprovalCode) FROM f_soh GROUP BY load_date
UNION ALL SELECT 'SalesOrderHeader' AS source_name, load_date, 'soh_SubTotal' AS column_name, CAST(min(CAST(soh_SubTotal AS DOUBLE)) AS VARCHAR) AS min_value, CAST(max(CAST(soh_SubTotal AS DOUBLE)) AS VARCHAR) AS max_value, count(DISTINCT CAST(soh_SubTotal AS DOUBLE)) AS distinct_count, count(*) - count(soh_SubTotal) AS null_count, stddev_samp(CAST(soh_SubTotal AS DOUBLE)) AS std_dev, avg(CAST(soh_SubTotal AS DOUBLE)) AS mean_value, sum(CAST(soh_SubTotal AS DOUBLE)) AS sum_value, count(*) FILTER (WHERE nb_SubTotal) AS null_count_before_fill FROM f_soh GROUP BY load_date
UNION ALL SELECT 'SalesOrderHeader' AS source_name, load_date, 'soh_TaxAmt' AS column_name, CAST(min(CAST(soh_TaxAmt AS DOUBLE)) AS VARCHAR) AS min_value, CAST(max(CAST(soh_TaxAmt AS DOUBLE)) AS VARCHAR) AS max_value, count(DISTINCT CAST(soh_TaxAmt AS DOUBLE)) AS distinct_count, count(*) - count(soh_TaxAmt) AS null_count, stddev_samp(CAST(soh_TaxAmt AS DOUBLE)) AS std_dev, avg(CAST(soh_TaxAmt AS DOUBLE)) AS mean_value, sum(CAST(soh_TaxAmt AS DOUBLE)) AS sum_value, count(*) FILTER (WHERE nb_TaxAmt) AS null_count_before_fill FROM f_soh GROUP BY load_date
UNION ALL SELECT 'SalesOrderHeader' AS source_name, load_date, 'soh_Freight' AS column_name, CAST(min(CAST(soh_Freight AS DOUBLE)) AS VARCHAR) AS min_value, CAST(max(CAST(soh_Freight AS DOUBLE)) AS VARCHAR) AS max_value, count(DISTINCT CAST(soh_Freight AS DOUBLE)) AS distinct_count, count(*) - count(soh_Freight) AS null_count, stddev_samp(CAST(soh_Freight AS DOUBLE)) AS std_dev, avg(CAST(soh_Freight AS DOUBLE)) AS mean_value, sum(CAST(soh_Freight AS DOUBLE)) AS sum_value, count(*) FILTER (WHERE nb_Freight) AS null_count_before_fill FROM f_soh GROUP BY load_date
UNION ALL SELECT 'SalesOrderHeader' AS source_name, load_date, 'soh_TotalDue' AS column_name, CAST(min(CAST(soh_TotalDue AS DOUBLE)) AS VARCHAR) AS min_value, CAST(max(CAST(soh_TotalDue AS DOUBLE)) AS VARCHAR) AS max_value, count(DISTINCT CAST(soh_TotalDue AS DOUBLE)) AS distinct_count, count(*) - count(soh_TotalDue) AS null_count, stddev_samp(CAST(soh_TotalDue AS DOUBLE)) AS std_dev, avg(CAST(soh_TotalDue AS DOUBLE)) AS mean_value, sum(CAST(soh_TotalDue AS DOUBLE)) AS sum_value, count(*) FILTER (WHERE nb_TotalDue) AS null_count_before_fill FROM f_soh GROUP BY load_date
UNION ALL SELECT 'SalesOrderHeader', load_date, 'soh_Comment', CAST(min(soh_Comment) AS VARCHAR), CAST(max(soh_Comment) AS VARCHAR), count(DISTINCT soh_Comment), count(*) - count(soh_Comment), NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, count(*) FILTER (WHERE nb_Comment) FROM f_soh GROUP BY load_date
UNION ALL SELECT 'SalesOrderHeader', load_date, 'soh_rowguid', CAST(min(soh_rowguid) AS VARCHAR), CAST(max(soh_rowguid) AS VARCHAR), count(DISTINCT soh_rowguid), count(*) - count(soh_rowguid), NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, count(*) FILTER (WHERE nb_rowguid) FROM f_soh GROUP BY load_date
UNION ALL SELECT 'SalesOrderHeader', load_date, 'soh_ModifiedDate', strftime(min(CAST(soh_ModifiedDate AS DATE)), '%Y-%m-%d'), strftime(max(CAST(soh_ModifiedDate AS DATE)), '%Y-%m-%d'), count(DISTINCT CAST(soh_ModifiedDate AS DATE)), count(*) - count(soh_ModifiedDate), NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, count(*) FILTER (WHERE nb_ModifiedDate) FROM f_soh GROUP BY load_date
UNION ALL SELECT 'SalesOrderDetail' AS source_name, load_date, 'sod_SalesOrderID' AS column_name, CAST(min(CAST(sod_SalesOrderID AS DOUBLE)) AS VARCHAR) AS min_value, CAST(max(CAST(sod_SalesOrderID AS DOUBLE)) AS VARCHAR) AS max_value, count(DISTINCT CAST(sod_SalesOrderID AS DOUBLE)) AS distinct_count, count(*) - count(sod_SalesOrderID) AS null_count, stddev_samp(CAST(sod_SalesOrderID AS DOUBLE)) AS std_dev, avg(CAST(sod_SalesOrderID AS DOUBLE)) AS mean_value, sum(CAST(sod_SalesOrderID AS DOUBLE)) AS sum_value, count(*) FILTER (WHERE nb_SalesOrderID) AS null_count_before_fill FROM f_sod GROUP BY load_date
UNION ALL SELECT 'SalesOrderDetail' AS source_name, load_date, 'sod_SalesOrderDetailID' AS column_name, CAST(min(CAST(sod_SalesOrderDetailID AS DOUBLE)) AS VARCHAR) AS min_value, CAST(max(CAST(sod_SalesOrderDetailID AS DOUBLE)) AS VARCHAR) AS max_value, count(DISTINCT CAST(sod_SalesOrderDetailID AS DOUBLE)) AS distinct_count, count(*) - count(sod_SalesOrderDetailID) AS null_count, stddev_samp(CAST(sod_SalesOrderDetailID AS DOUBLE)) AS std_dev, avg(CAST(sod_SalesOrderDetailID AS DOUBLE)) AS mean_value, sum(CAST(sod_SalesOrderDetailID AS DOUBLE)) AS sum_value, count(*) FILTER (WHERE nb_SalesOrderDetailID) AS null_count_before_fill FROM f_sod GROUP BY load_date
UNION ALL SELECT 'SalesOrderDetail' AS source_name, load_date, 'sod_OrderQty' AS column_name, CAST(min(CAST(sod_OrderQty AS DOUBLE)) AS VARCHAR) AS min_value, CAST(max(CAST(sod_OrderQty AS DOUBLE)) AS VARCHAR) AS max_value, count(DISTINCT CAST(sod_OrderQty AS DOUBLE)) AS distinct_count, count(*) - count(sod_OrderQty) AS null_count, stddev_samp(CAST(sod_OrderQty AS DOUBLE)) AS std_dev, avg(CAST(sod_OrderQty AS DOUBLE)) AS mean_value, sum(CAST(sod_OrderQty AS DOUBLE)) AS sum_value, count(*) FILTER (WHERE nb_OrderQty) AS null_count_before_fill FROM f_sod GROUP BY load_date
UNION ALL SELECT 'SalesOrderDetail' AS source_name, load_date, 'sod_ProductID' AS column_name, CAST(min(CAST(sod_ProductID AS DOUBLE)) AS VARCHAR) AS min_value, CAST(max(CAST(sod_ProductID AS DOUBLE)) AS VARCHAR) AS max_value, count(DISTINCT CAST(sod_ProductID AS DOUBLE)) AS distinct_count, count(*) - count(sod_ProductID) AS null_count, stddev_samp(CAST(sod_ProductID AS DOUBLE)) AS std_dev, avg(CAST(sod_ProductID AS DOUBLE)) AS mean_value, sum(CAST(sod_ProductID AS DOUBLE)) AS sum_value, count(*) FILTER (WHERE nb_ProductID) AS null_count_before_fill FROM f_sod GROUP BY load_date
UNION ALL SELECT 'SalesOrderDetail' AS source_name, load_date, 'sod_UnitPrice' AS column_name, CAST(min(CAST(sod_UnitPrice AS DOUBLE)) AS VARCHAR) AS min_value, CAST(max(CAST(sod_UnitPrice AS DOUBLE)) AS VARCHAR) AS max_value, count(DISTINCT CAST(sod_UnitPrice AS DOUBLE)) AS distinct_count, count(*) - count(sod_UnitPrice) AS null_count, stddev_samp(CAST(sod_UnitPrice AS DOUBLE)) AS std_dev, avg(CAST(sod_UnitPrice AS DOUBLE)) AS mean_value, sum(CAST(sod_UnitPrice AS DOUBLE)) AS sum_value, count(*) FILTER (WHERE nb_UnitPrice) AS null_count_before_fill FROM f_sod GROUP BY load_date
UNION ALL SELECT 'SalesOrderDetail' AS source_name, load_date, 'sod_UnitPriceDiscount' AS column_name, CAST(min(CAST(sod_UnitPriceDiscount AS DOUBLE)) AS VARCHAR) AS min_value, CAST(max(CAST(sod_UnitPriceDiscount AS DOUBLE)) AS VARCHAR) AS max_value, count(DISTINCT CAST(sod_UnitPriceDiscount AS DOUBLE)) AS distinct_count, count(*) - count(sod_UnitPriceDiscount) AS null_count, stddev_samp(CAST(sod_UnitPriceDiscount AS DOUBLE)) AS std_dev, avg(CAST(sod_UnitPriceDiscount AS DOUBLE)) AS mean_value, sum(CAST(sod_UnitPriceDiscount AS DOUBLE)) AS sum_value, count(*) FILTER (WHERE nb_UnitPriceDiscount) AS null_count_before_fill FROM f_sod GROUP BY load_date
UNION ALL SELECT 'SalesOrderDetail' AS source_name, load_date, 'sod_LineTotal' AS column_name, CAST(min(CAST(sod_LineTotal AS DOUBLE)) AS VARCHAR) AS min_value, CAST(max(CAST(sod_LineTotal AS DOUBLE)) AS VARCHAR) AS max_value, count(DISTINCT CAST(sod_LineTotal AS DOUBLE)) AS distinct_count, count(*) - count(sod_LineTotal) AS null_count, stddev_samp(CAST(sod_LineTotal AS DOUBLE)) AS std_dev, avg(CAST(sod_LineTotal AS DOUBLE)) AS mean_value, sum(CAST(sod_LineTotal AS DOUBLE)) AS sum_value, count(*) FILTER (WHERE nb_LineTotal) AS null_count_before_fill FROM f_sod GROUP BY load_date
UNION ALL SELECT 'SalesOrderDetail', load_date, 'sod_rowguid', CAST(min(sod_rowguid) AS VARCHAR), CAST(max(sod_rowguid) AS VARCHAR), count(DISTINCT sod_rowguid), count(*) - count(sod_rowguid), NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, count(*) FILTER (WHERE nb_rowguid) FROM f_sod GROUP BY load_date
UNION ALL SELECT 'SalesOrderDetail', load_date, 'sod_ModifiedDate', strftime(min(CAST(sod_ModifiedDate AS DATE)), '%Y-%m-%d'), strftime(max(CAST(sod_ModifiedDate AS DATE)), '%Y-%m-%d'), count(DISTINCT CAST(sod_ModifiedDate AS DATE)), count(*) - count(sod_ModifiedDate), NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, count(*) FILTER (WHERE nb_ModifiedDate) FROM f_sod GROUP BY load_date
