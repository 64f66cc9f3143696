-- Sellers ranked by the exact sum of their buyers' four-decimal intimacy towards them; top 1000.
WITH t AS (
    SELECT DISTINCT order_id, user_id AS buyer, topic_user_id AS seller FROM user_orders
    WHERE user_id IS NOT NULL AND topic_user_id IS NOT NULL AND user_id <> topic_user_id
), d AS (
    SELECT buyer AS u, seller AS v, order_id, true AS bought FROM t
    UNION ALL SELECT seller, buyer, order_id, false FROM t
), e AS (
    SELECT u, v, count(DISTINCT order_id) AS n, bool_or(bought) AS bought FROM d GROUP BY u, v
), tot AS (
    SELECT u, sum(n) AS total FROM e GROUP BY u
), g AS (
    SELECT e.u, e.v, e.bought, CAST(printf('%.4f', e.n / tot.total) AS DOUBLE) + 0.0 AS intimacy
    FROM e JOIN tot ON e.u = tot.u
), q AS (
    SELECT v AS seller, CAST(sum(CAST(intimacy AS DECIMAL(18, 4))) AS DOUBLE) AS quality
    FROM g WHERE bought GROUP BY v
)
SELECT CAST(seller AS VARCHAR) AS user_id, quality FROM q ORDER BY quality DESC, seller LIMIT 1000
