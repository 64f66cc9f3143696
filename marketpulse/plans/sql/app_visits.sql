-- Visits: events of one visitor with at most 30 minutes between them.
WITH e AS (SELECT DISTINCT * FROM app_events),
gaps AS (
    SELECT *, coalesce("time" - lag("time") OVER w > INTERVAL 30 MINUTE, true) AS starts
    FROM e WINDOW w AS (PARTITION BY distinct_id ORDER BY "time")
), numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY distinct_id ORDER BY "time" ROWS UNBOUNDED PRECEDING) AS visit FROM gaps
)
SELECT distinct_id, min("time") AT TIME ZONE 'UTC' AS visit_start, max("time") AT TIME ZONE 'UTC' AS visit_end, count(*) AS events,
       count(*) FILTER (WHERE event IN ('ViewTopic', 'commodityDetail')) AS topic_views, bool_or(event = 'PayOrder') AS paid
FROM numbered GROUP BY distinct_id, visit
