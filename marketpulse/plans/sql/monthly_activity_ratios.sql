-- Orders per user and month over the month before.
WITH m AS (
    SELECT user_id, CAST(day / 100 AS INTEGER) AS month, count(*) AS n
    FROM user_orders WHERE user_id IS NOT NULL GROUP BY user_id, CAST(day / 100 AS INTEGER)
), last AS (SELECT max(CAST(day / 100 AS INTEGER)) AS lm FROM user_orders),
nxt AS (
    SELECT user_id, CASE WHEN month % 100 = 12 THEN month + 89 ELSE month + 1 END AS month, n FROM m
), keys AS (
    SELECT user_id, month FROM m
    UNION
    SELECT user_id, month FROM nxt, last WHERE month <= last.lm
)
SELECT k.user_id, k.month, coalesce(cur.n, 0) AS orders, coalesce(prev.n, 0) AS previous_orders,
       CASE WHEN coalesce(prev.n, 0) = 0 THEN NULL
            ELSE CAST(printf('%.4f', coalesce(cur.n, 0) / prev.n) AS DOUBLE) + 0.0 END AS ratio
FROM keys k
LEFT JOIN m cur ON cur.user_id = k.user_id AND cur.month = k.month
LEFT JOIN nxt prev ON prev.user_id = k.user_id AND prev.month = k.month
