-- Orders per week ending Sunday, labelled Monday~Sunday.
WITH d AS (
    SELECT try_strptime(CAST(day AS VARCHAR), '%Y%m%d')::DATE AS d FROM user_orders
), w AS (
    SELECT d, d + CAST((7 - dayofweek(d)) % 7 AS INTEGER) AS sunday FROM d WHERE d IS NOT NULL
)
SELECT strftime(sunday - 6, '%Y-%m-%d') || '~' || strftime(sunday, '%Y-%m-%d') AS week_label,
       count(*) AS orders,
       count(*) FILTER (WHERE dayofweek(d) = 0) AS sunday_orders,
       count(*) FILTER (WHERE dayofweek(d) = 1) AS monday_orders
FROM w GROUP BY sunday
