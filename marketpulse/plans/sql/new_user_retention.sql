-- Share of each day's new accounts with an event exactly N days later.
WITH a AS (SELECT DISTINCT distinct_id, CAST("time" AS DATE) AS d FROM app_events),
b AS (SELECT min(d) AS lo, max(d) AS hi FROM a),
u AS (SELECT DISTINCT user_id, CAST(make_timestamp(user_ctime * 1000000) AS DATE) AS day FROM users WHERE user_ctime IS NOT NULL),
r AS (
    SELECT u.day, h.horizon, count(*) AS users, count(a.d) AS returned
    FROM u CROSS JOIN (SELECT unnest([1, 5, 7, 30]) AS horizon) h CROSS JOIN b
    LEFT JOIN a ON a.distinct_id = CAST(u.user_id AS VARCHAR) AND a.d = u.day + h.horizon
    WHERE u.day + h.horizon BETWEEN b.lo AND b.hi
    GROUP BY u.day, h.horizon
)
SELECT day, horizon, users, returned, CAST(printf('%.4f', returned / users) AS DOUBLE) AS rate FROM r
