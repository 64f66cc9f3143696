-- Sellers above 0.7 over the 60 days before the clock (midnight after the newest order day).
WITH clock AS (
    SELECT (CAST(floor(max(order_ctime) / 86400) AS BIGINT) + 1) * 86400 AS as_of FROM user_orders
), win AS (
    SELECT o.* FROM user_orders o, clock c
    WHERE o.order_ctime > c.as_of - 60 * 86400 AND o.order_ctime < c.as_of
), pairs AS (
    SELECT topic_user_id AS seller_id, user_id AS buyer_id, count(*) AS n
    FROM win WHERE topic_user_id IS NOT NULL GROUP BY topic_user_id, user_id
), stats AS (
    SELECT seller_id, count(*) AS buyers, count(*) FILTER (WHERE n > 1) AS repeats
    FROM pairs GROUP BY seller_id
), kept AS (
    SELECT seller_id, CAST(printf('%.4f', repeats / buyers) AS DOUBLE) + 0.0 AS ratio, repeats FROM stats
)
SELECT strftime(DATE '1970-01-01' + CAST(c.as_of / 86400 AS INTEGER), '%Y%m%d') AS day,
       seller_id AS user_id, ratio AS launcher_return_ratio, CAST(0.7 AS DOUBLE) AS launcher_point_ratio,
       c.as_of AS create_time
FROM kept, clock c
WHERE repeats > 1 AND ratio > 0.7
