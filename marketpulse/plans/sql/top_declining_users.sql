-- The ten lowest activity ratios of the default activity report.
WITH clock AS (
    SELECT DATE '1970-01-01' + CAST(floor(max(order_ctime) / 86400) AS INTEGER) + 1 AS d FROM user_orders
), b AS (
    SELECT CAST(strftime(date_trunc('month', d), '%Y%m%d') AS INTEGER) AS f,
           CAST(strftime(date_trunc('month', d) - INTERVAL 1 MONTH, '%Y%m%d') AS INTEGER) AS p
    FROM clock
), counts AS (
    SELECT user_id,
           count(*) FILTER (WHERE day >= b.f) AS cur,
           count(*) FILTER (WHERE day < b.f) AS prev
    FROM user_orders, b WHERE day >= b.p GROUP BY user_id
), kept AS (
    SELECT user_id, CAST(printf('%.4f', cur / prev) AS DOUBLE) + 0.0 AS ratio
    FROM counts WHERE user_id IS NOT NULL AND cur > 0 AND prev > 0
)
SELECT CAST(row_number() OVER (ORDER BY ratio, user_id) AS INTEGER) AS position,
       user_id, ratio AS launcher_active_ratio
FROM kept WHERE ratio < 0.2
ORDER BY ratio, user_id
LIMIT 10
