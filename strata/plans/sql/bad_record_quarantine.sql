SELECT CustomerID, Timestamp, BirthDate, MaritalStatus, AnnualRevenue, TotalChildren, NumberCarsOwned,
    HomeOwnerFlag, Education, Occupation, CommuteDistance, source_file, bad_column
FROM ({csv_checked}) WHERE bad_column IS NOT NULL
