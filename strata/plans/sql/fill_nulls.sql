SELECT CustomerID, NameStyle, coalesce(Title, 'NA') AS Title, coalesce(FirstName, 'NA') AS FirstName,
    coalesce(MiddleName, 'NA') AS MiddleName, coalesce(LastName, 'NA') AS LastName, coalesce(Suffix, 'NA') AS Suffix,
    coalesce(CompanyName, 'NA') AS CompanyName, coalesce(SalesPerson, 'NA') AS SalesPerson,
    coalesce(EmailAddress, 'NA') AS EmailAddress, coalesce(Phone, 'NA') AS Phone,
    coalesce(PasswordHash, 'NA') AS PasswordHash, coalesce(PasswordSalt, 'NA') AS PasswordSalt,
    coalesce(rowguid, 'NA') AS rowguid, coalesce(ModifiedDate, TIMESTAMPTZ '1900-01-01 00:00:00+00') AS ModifiedDate,
    coalesce(source_file, 'NA') AS source_file
FROM bronze_customer
