-- Users whose current/previous order ratio in the clock's month is below 0.2.
WITH clock AS (
    SELECT (CAST(floor(max(order_ctime) / 86400) AS BIGINT) + 1) * 86400 AS as_of,
           DATE '1970-01-01' + CAST(floor(max(order_ctime) / 86400) AS INTEGER) + 1 AS d
    FROM user_orders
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
SELECT strftime(c.d, '%Y%m%d') AS day, user_id, ratio AS launcher_active_ratio,
       CAST(0.2 AS DOUBLE) AS launcher_point_ratio, c.as_of AS create_time
FROM kept, clock c
WHERE ratio < 0.2
