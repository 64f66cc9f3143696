-- Searches and distinct searchers per partition day and normalized keyword.
WITH s AS (
    SELECT try_strptime(CAST(day AS VARCHAR), '%Y%m%d')::DATE AS day,
           lower(regexp_replace(
               regexp_replace(properties.keyword, '^[ \t\n\x0B\f\r\x{00A0}\x{3000}]+|[ \t\n\x0B\f\r\x{00A0}\x{3000}]+$', '', 'g'),
               '[ \t\n\x0B\f\r\x{00A0}\x{3000}]+', ' ', 'g')) AS keyword,
           distinct_id
    FROM app_events WHERE event = 'Search' AND properties.keyword IS NOT NULL
)
SELECT day, keyword, count(*) AS searches, count(DISTINCT distinct_id) AS searchers
FROM s WHERE length(keyword) > 0 GROUP BY day, keyword
