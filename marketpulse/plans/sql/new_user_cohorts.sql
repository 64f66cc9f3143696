-- Distinct accounts registered after midnight of d - N for every log day d and N in 5, 7.
WITH days AS (
    SELECT unnest(generate_series(min(log_day), max(log_day), INTERVAL 1 DAY))::DATE AS day FROM rank_log
), grid AS (
    SELECT day, horizon FROM days, (VALUES (5), (7)) h(horizon)
), acc AS (
    SELECT user_id, max(user_ctime) AS ctime FROM users WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT g.day, CAST(g.horizon AS INTEGER) AS horizon,
       (SELECT count(*) FROM acc WHERE acc.ctime > epoch(g.day - g.horizon)) AS users
FROM grid g
