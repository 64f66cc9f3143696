-- Distinct actions per UTC day of action_time and type, a redelivered action counted once.
SELECT CAST(CAST(action_time AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS DATE) AS day, action_type, count(DISTINCT action_id) AS actions
FROM topic_actions
GROUP BY 1, 2
