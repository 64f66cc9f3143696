-- Orders entering each status per day, and standing in it at the end of the day.
WITH c AS (
    SELECT DISTINCT change_id, order_id, status, changed_at, CAST(changed_at AT TIME ZONE 'UTC' AS DATE) AS d FROM order_changes
), o AS (SELECT order_id, max(amount_cents) AS cents FROM user_orders GROUP BY order_id),
days AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS d FROM c),
entered AS (
    SELECT d, status, count(*) AS n, sum(coalesce(cents, 0)) AS cents
    FROM (SELECT DISTINCT d, status, order_id FROM c) LEFT JOIN o USING (order_id) GROUP BY d, status
), spans AS (
    SELECT order_id, status, d, lead(d, 1, DATE '9999-12-31') OVER (PARTITION BY order_id ORDER BY changed_at, change_id) AS left_on FROM c
), standing AS (
    SELECT days.d, status, count(*) AS n, sum(coalesce(cents, 0)) AS cents
    FROM spans JOIN days ON days.d >= spans.d AND days.d < left_on LEFT JOIN o USING (order_id) GROUP BY days.d, status
)
SELECT coalesce(e.d, s.d) AS day, coalesce(e.status, s.status) AS status,
       coalesce(e.n, 0)::BIGINT AS entered, coalesce(e.cents, 0)::BIGINT AS entered_cents,
       coalesce(s.n, 0)::BIGINT AS standing, coalesce(s.cents, 0)::BIGINT AS standing_cents
FROM entered e FULL JOIN standing s ON e.d = s.d AND e.status = s.status
