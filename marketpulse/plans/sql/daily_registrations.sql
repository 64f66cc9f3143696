-- Distinct accounts per UTC registration day.
SELECT DATE '1970-01-01' + CAST(floor(user_ctime / 86400) AS INTEGER) AS day, count(DISTINCT user_id) AS accounts
FROM users WHERE user_ctime IS NOT NULL
GROUP BY 1
