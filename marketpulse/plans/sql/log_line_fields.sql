-- Marked lines with the first valid timestamp (UTC epoch seconds) and the brace-delimited payload.
WITH m AS (
    SELECT log_day, value,
           regexp_extract(value, '(20[0-3][0-9]-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01]) ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])', 1) AS t,
           regexp_extract(value, '(\{.*\})', 1) AS p
    FROM rank_log WHERE contains(value, 'query index recommend topic time detail')
)
SELECT log_day,
       CAST(epoch(try_strptime(CASE WHEN t <> '' THEN t END, '%Y-%m-%d %H:%M:%S')) AS BIGINT) AS log_time,
       CASE WHEN p <> '' THEN p END AS payload,
       value
FROM m
