SELECT TIMESTAMP 'infinity' AS landed_before, TIMESTAMP '2023-12-15' AS clock
