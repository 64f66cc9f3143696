-- After streaming every order: one row per distinct order_id with its columns (copies of an order are identical).
SELECT DISTINCT order_id, user_id, topic_user_id, topic_id, quantity, amount_cents, status, order_ctime, day
FROM user_orders
