-- The seven days ending at each parsed end day, newest first.
WITH d AS (
    SELECT request_id,
           CASE WHEN regexp_full_match(replace(replace(endday, '-', ''), '/', ''), '[0-9]{8}')
                THEN try_strptime(replace(replace(endday, '-', ''), '/', ''), '%Y%m%d')::DATE END AS a
    FROM run_requests
), p AS (SELECT unnest(range(1, 8)) AS position)
SELECT request_id, CAST(position AS INTEGER) AS position, a - CAST(position - 1 AS INTEGER) AS day
FROM d, p WHERE a IS NOT NULL
