-- Directed intimacy edges between users who traded, each order counted once.
WITH t AS (
    SELECT DISTINCT order_id, user_id AS buyer, topic_user_id AS seller FROM user_orders
    WHERE user_id IS NOT NULL AND topic_user_id IS NOT NULL AND user_id <> topic_user_id
), d AS (
    SELECT buyer AS u, seller AS v, order_id FROM t UNION ALL SELECT seller, buyer, order_id FROM t
), e AS (
    SELECT u, v, count(DISTINCT order_id) AS n FROM d GROUP BY u, v
), tot AS (
    SELECT u, sum(n) AS total FROM e GROUP BY u
)
SELECT e.u AS user_id, e.v AS other_user_id, e.n AS orders_between,
       CAST(printf('%.4f', e.n / tot.total) AS DOUBLE) + 0.0 AS intimacy
FROM e JOIN tot ON e.u = tot.u
