-- Requests per local hour of the gateway stamp.
WITH s AS (
    SELECT CASE WHEN regexp_matches(value, '^[^\[]*\[[^\]]*\]') THEN regexp_extract(value, '^[^\[]*\[([^\]]*)\]', 1) END AS stamp
    FROM access_log
), m AS (
    SELECT stamp,
           CASE substr(stamp, 4, 3)
               WHEN 'Jan' THEN '01' WHEN 'Feb' THEN '02' WHEN 'Mar' THEN '03' WHEN 'Apr' THEN '04'
               WHEN 'May' THEN '05' WHEN 'Jun' THEN '06' WHEN 'Jul' THEN '07' WHEN 'Aug' THEN '08'
               WHEN 'Sep' THEN '09' WHEN 'Oct' THEN '10' WHEN 'Nov' THEN '11' WHEN 'Dec' THEN '12' END AS mon
    FROM s
)
SELECT substr(stamp, 8, 4) || '-' || mon || '-' || substr(stamp, 1, 2) || '(' || substr(stamp, 13, 2) || ')' AS hour_label,
       count(*) AS requests
FROM m WHERE length(stamp) >= 12 AND mon IS NOT NULL
GROUP BY 1
