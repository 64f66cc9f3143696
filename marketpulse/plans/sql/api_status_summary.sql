-- Gateway requests, bytes and latency per local stamp day and status class.
WITH s AS (
    SELECT value,
           CASE WHEN regexp_matches(value, '^[^\[]*\[[^\]]*\]') THEN regexp_extract(value, '^[^\[]*\[([^\]]*)\]', 1) END AS stamp,
           regexp_extract(value, '" ([0-9]{3}) ([0-9]+|-) ', 1) AS status,
           regexp_extract(value, '" ([0-9]{3}) ([0-9]+|-) ', 2) AS size,
           regexp_extract(value, ' ([0-9]+\.[0-9]+)$', 1) AS secs
    FROM access_log
), m AS (
    SELECT *,
           CASE substr(stamp, 4, 3)
               WHEN 'Jan' THEN '01' WHEN 'Feb' THEN '02' WHEN 'Mar' THEN '03' WHEN 'Apr' THEN '04'
               WHEN 'May' THEN '05' WHEN 'Jun' THEN '06' WHEN 'Jul' THEN '07' WHEN 'Aug' THEN '08'
               WHEN 'Sep' THEN '09' WHEN 'Oct' THEN '10' WHEN 'Nov' THEN '11' WHEN 'Dec' THEN '12' END AS mon
    FROM s
), r AS (
    SELECT substr(stamp, 8, 4) || '-' || mon || '-' || substr(stamp, 1, 2) AS day,
           substr(status, 1, 1) || 'xx' AS status_class,
           CASE WHEN regexp_full_match(size, '[0-9]+') THEN CAST(size AS BIGINT) ELSE 0 END AS bytes,
           CASE WHEN secs <> '' THEN CAST(CAST(secs AS DECIMAL(18, 3)) * 1000 AS BIGINT) END AS ms
    FROM m WHERE length(stamp) >= 12 AND mon IS NOT NULL AND status <> ''
), g AS (
    SELECT day, status_class, count(*) AS requests, CAST(sum(bytes) AS BIGINT) AS bytes,
           count(ms) AS timed_requests, CAST(coalesce(sum(ms), 0) AS BIGINT) AS total_ms
    FROM r GROUP BY day, status_class
)
SELECT day, status_class, requests, bytes, timed_requests, total_ms,
       CASE WHEN timed_requests = 0 THEN NULL
            ELSE CAST(printf('%.4f', total_ms / timed_requests) AS DOUBLE) + 0.0 END AS mean_ms
FROM g
