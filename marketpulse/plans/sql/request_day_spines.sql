-- Every day of each request's parsed range, both ends included.
WITH d AS (
    SELECT request_id,
           CASE WHEN regexp_full_match(replace(replace(startday, '-', ''), '/', ''), '[0-9]{8}')
                THEN try_strptime(replace(replace(startday, '-', ''), '/', ''), '%Y%m%d')::DATE END AS s,
           CASE WHEN regexp_full_match(replace(replace(endday, '-', ''), '/', ''), '[0-9]{8}')
                THEN try_strptime(replace(replace(endday, '-', ''), '/', ''), '%Y%m%d')::DATE END AS e
    FROM run_requests
), days AS (
    SELECT request_id, unnest(generate_series(s, e, INTERVAL 1 DAY))::DATE AS day
    FROM d WHERE s IS NOT NULL AND e IS NOT NULL AND s <= e
)
SELECT request_id, day, strftime(day, '%Y%m%d') AS day_text FROM days
