SELECT v_id AS CustomerID, v_ts AS Timestamp, v_birth AS BirthDate, MaritalStatus, v_revenue AS AnnualRevenue,
    v_children AS TotalChildren, v_cars AS NumberCarsOwned, v_owner AS HomeOwnerFlag, Education, Occupation,
    CommuteDistance, source_file
FROM ({csv_checked}) WHERE bad_column IS NULL
