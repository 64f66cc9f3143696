-- Top 50 unordered listings per user from close top-1000 givers, scored intimacy x quality.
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
), givers AS (
    SELECT seller, quality FROM q ORDER BY quality DESC, seller LIMIT 1000
), cand AS (
    SELECT g.u, tp.topic_id, g.intimacy * givers.quality AS score
    FROM g JOIN givers ON g.v = givers.seller JOIN topics tp ON tp.user_id = givers.seller
    WHERE g.intimacy > 0
), fresh AS (
    SELECT * FROM cand c WHERE NOT EXISTS (
        SELECT 1 FROM user_orders o WHERE o.user_id = c.u AND o.topic_id = c.topic_id)
), ranked AS (
    SELECT u, topic_id, score, row_number() OVER (PARTITION BY u ORDER BY score DESC, topic_id) AS position FROM fresh
)
SELECT u AS user_id, CAST(position AS INTEGER) AS position, topic_id, score FROM ranked WHERE position <= 50
