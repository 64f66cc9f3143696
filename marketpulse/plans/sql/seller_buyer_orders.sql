-- Order rows per (seller, buyer) over the whole order history.
SELECT topic_user_id AS seller_id, user_id AS buyer_id, count(*) AS orders
FROM user_orders
WHERE order_ctime IS NOT NULL
GROUP BY topic_user_id, user_id
