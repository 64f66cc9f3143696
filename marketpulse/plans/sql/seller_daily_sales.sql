-- Orders, sold orders and amount, refunds and cancellations per seller and day, copies counted once.
WITH one AS (
    SELECT DISTINCT ON (order_id) order_id, topic_user_id, day, status, amount_cents
    FROM user_orders WHERE topic_user_id IS NOT NULL
)
SELECT topic_user_id AS seller_id, day, count(*) AS orders,
       count(*) FILTER (WHERE status IN ('paid', 'shipped', 'finished')) AS sold_orders,
       CAST(coalesce(sum(amount_cents) FILTER (WHERE status IN ('paid', 'shipped', 'finished')), 0) AS BIGINT) AS sold_cents,
       count(*) FILTER (WHERE status = 'refunded') AS refunded_orders,
       count(*) FILTER (WHERE status = 'cancelled') AS cancelled_orders
FROM one GROUP BY topic_user_id, day
