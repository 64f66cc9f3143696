-- First day of each request's month and of the month before, as yyyyMMdd text.
WITH m AS (
    SELECT request_id, substr(replace(replace(month, '-', ''), '/', ''), 1, 6) AS h
    FROM run_requests WHERE month IS NOT NULL
), f AS (
    SELECT request_id,
           CASE WHEN regexp_full_match(h, '[0-9]{4}(0[1-9]|1[0-2])')
                THEN make_date(CAST(substr(h, 1, 4) AS INTEGER), CAST(substr(h, 5, 2) AS INTEGER), 1) END AS first
    FROM m
)
SELECT request_id, strftime(first, '%Y%m%d') AS this_month,
       strftime(first - INTERVAL 1 MONTH, '%Y%m%d') AS last_month
FROM f
