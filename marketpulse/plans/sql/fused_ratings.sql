-- Summed behaviour weights of distinct actions per user and topic over seven days.
WITH e AS (SELECT try_strptime(CAST(max(day) AS VARCHAR), '%Y%m%d')::DATE AS d FROM topic_actions),
w AS (
    SELECT DISTINCT a.user_id, a.topic_id, a.action_id, a.action_type FROM topic_actions a, e
    WHERE a.day BETWEEN CAST(strftime(e.d - 6, '%Y%m%d') AS INTEGER) AND CAST(strftime(e.d, '%Y%m%d') AS INTEGER)
      AND a.topic_id IS NOT NULL
)
SELECT user_id, topic_id,
       CAST(sum(CASE action_type WHEN 'view' THEN 1 WHEN 'like' THEN 2 WHEN 'collect' THEN 3 WHEN 'comment' THEN 3
                WHEN 'share' THEN 4 WHEN 'chat' THEN 4 WHEN 'order' THEN 5 ELSE 0 END) AS DOUBLE) AS rating
FROM w GROUP BY user_id, topic_id
