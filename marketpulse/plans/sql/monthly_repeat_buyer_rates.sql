-- Repeat-buyer share per seller and calendar month; orders exactly at a month's first midnight belong to no month.
WITH rows AS (
    SELECT DATE '1970-01-01' + CAST(floor(order_ctime / 86400) AS INTEGER) AS d,
           order_ctime, topic_user_id AS seller_id, user_id AS buyer_id
    FROM user_orders
    WHERE topic_user_id IS NOT NULL AND order_ctime IS NOT NULL
), inside AS (
    SELECT year(d) * 100 + month(d) AS month, seller_id, buyer_id FROM rows
    WHERE NOT (order_ctime % 86400 = 0 AND day(d) = 1)
), pairs AS (
    SELECT month, seller_id, buyer_id, count(*) AS n FROM inside GROUP BY month, seller_id, buyer_id
), stats AS (
    SELECT month, seller_id, count(*) AS buyers, count(*) FILTER (WHERE n > 1) AS repeat_buyers
    FROM pairs GROUP BY month, seller_id
)
SELECT CAST(month AS INTEGER) AS month, seller_id, buyers, repeat_buyers,
       CAST(printf('%.4f', repeat_buyers / buyers) AS DOUBLE) + 0.0 AS ratio
FROM stats
