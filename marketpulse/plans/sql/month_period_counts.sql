-- Orders per user from the clock's month on, and in the month before (by the day partition).
WITH clock AS (
    SELECT DATE '1970-01-01' + CAST(floor(max(order_ctime) / 86400) AS INTEGER) + 1 AS d FROM user_orders
), b AS (
    SELECT CAST(strftime(date_trunc('month', d), '%Y%m%d') AS INTEGER) AS f,
           CAST(strftime(date_trunc('month', d) - INTERVAL 1 MONTH, '%Y%m%d') AS INTEGER) AS p
    FROM clock
)
SELECT user_id,
       count(*) FILTER (WHERE day >= b.f) AS current_orders,
       count(*) FILTER (WHERE day < b.f) AS previous_orders
FROM user_orders, b
WHERE day >= b.p
GROUP BY user_id
