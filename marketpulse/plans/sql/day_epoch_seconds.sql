-- UTC midnight of each distinct order partition day.
WITH days AS (SELECT DISTINCT day FROM user_orders)
SELECT day,
       CAST(epoch(try_strptime(CAST(day AS VARCHAR), '%Y%m%d')::DATE) AS BIGINT) AS midnight_s,
       CAST(epoch(try_strptime(CAST(day AS VARCHAR), '%Y%m%d')::DATE) AS BIGINT) * 1000 AS midnight_ms
FROM days
