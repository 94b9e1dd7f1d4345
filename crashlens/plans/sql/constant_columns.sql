-- Crash years with typed NULL columns.
SELECT year, CAST(NULL AS INTEGER) AS killed, CAST(NULL AS BIGINT) AS killed_am FROM crashes
