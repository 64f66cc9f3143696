-- Every app event with its six UTC time labels.
SELECT distinct_id, event, CAST(time AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS time,
       strftime(CAST(time AS TIMESTAMPTZ) AT TIME ZONE 'UTC', '%Y-%m-%d') AS day_dash,
       strftime(CAST(time AS TIMESTAMPTZ) AT TIME ZONE 'UTC', '%Y%m%d') AS day_compact,
       strftime(CAST(time AS TIMESTAMPTZ) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS second,
       strftime(CAST(time AS TIMESTAMPTZ) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M') AS minute,
       strftime(CAST(time AS TIMESTAMPTZ) AT TIME ZONE 'UTC', '%Y-%m-%d(%H)') AS day_hour,
       strftime(CAST(time AS TIMESTAMPTZ) AT TIME ZONE 'UTC', '%H') AS hour
FROM app_events
