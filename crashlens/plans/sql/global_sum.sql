-- Injured and killed over all typed crashes.
SELECT CAST(sum(injured) AS BIGINT) AS injured, CAST(sum(killed) AS BIGINT) AS killed FROM crashes
