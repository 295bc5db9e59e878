SELECT TIMESTAMP '2023-10-01 12:00:00' AS landed_before, landed_before AS clock
