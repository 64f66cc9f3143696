-- Each request's start day moved back and forward by seven days.
WITH d AS (
    SELECT request_id,
           CASE WHEN regexp_full_match(replace(replace(startday, '-', ''), '/', ''), '[0-9]{8}')
                THEN try_strptime(replace(replace(startday, '-', ''), '/', ''), '%Y%m%d')::DATE END AS s
    FROM run_requests
)
SELECT request_id, strftime(s - 7, '%Y-%m-%d') AS before, strftime(s + 7, '%Y-%m-%d') AS after FROM d
