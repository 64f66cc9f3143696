-- Distinct viewers, engaged users, chatters and buyers per listing over seven days, and view-to-order share.
WITH e AS (SELECT try_strptime(CAST(max(day) AS VARCHAR), '%Y%m%d')::DATE AS d FROM topic_actions),
w AS (
    SELECT a.* FROM topic_actions a, e
    WHERE a.day BETWEEN CAST(strftime(e.d - 6, '%Y%m%d') AS INTEGER) AND CAST(strftime(e.d, '%Y%m%d') AS INTEGER)
      AND a.topic_id IS NOT NULL
), c AS (
    SELECT topic_id,
           count(DISTINCT user_id) FILTER (WHERE action_type = 'view') AS viewers,
           count(DISTINCT user_id) FILTER (WHERE action_type IN ('like', 'collect', 'comment', 'share')) AS engaged,
           count(DISTINCT user_id) FILTER (WHERE action_type = 'chat') AS chatters,
           count(DISTINCT user_id) FILTER (WHERE action_type = 'order') AS buyers
    FROM w GROUP BY topic_id
)
SELECT topic_id, viewers, engaged, chatters, buyers,
       CASE WHEN viewers = 0 THEN NULL ELSE CAST(printf('%.4f', buyers / viewers) AS DOUBLE) + 0.0 END AS view_to_order
FROM c
