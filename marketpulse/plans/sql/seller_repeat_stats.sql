-- Buyers, repeat buyers and their rounded ratio per seller over the whole history.
WITH pairs AS (
    SELECT topic_user_id AS seller_id, user_id AS buyer_id, count(*) AS n
    FROM user_orders
    WHERE topic_user_id IS NOT NULL AND order_ctime IS NOT NULL
    GROUP BY topic_user_id, user_id
), stats AS (
    SELECT seller_id, count(*) AS buyers, count(*) FILTER (WHERE n > 1) AS repeat_buyers
    FROM pairs GROUP BY seller_id
)
SELECT seller_id, buyers, repeat_buyers,
       CAST(printf('%.4f', repeat_buyers / buyers) AS DOUBLE) + 0.0 AS ratio
FROM stats
