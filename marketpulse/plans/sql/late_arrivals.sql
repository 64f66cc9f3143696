-- Events filed under a partition day other than their UTC day.
WITH r AS (
    SELECT day, date_diff('day', CAST(CAST(time AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS DATE),
                          try_strptime(CAST(day AS VARCHAR), '%Y%m%d')::DATE) AS lag
    FROM app_events
)
SELECT day, count(*) AS events, count(*) FILTER (WHERE lag <> 0) AS late,
       CAST(greatest(coalesce(max(lag), 0), 0) AS INTEGER) AS max_lag_days
FROM r GROUP BY day
