-- User and topic counts of the last seven days in one relation.
WITH e AS (SELECT try_strptime(CAST(max(day) AS VARCHAR), '%Y%m%d')::DATE AS d FROM topic_actions),
w AS (
    SELECT a.* FROM topic_actions a, e
    WHERE a.day BETWEEN CAST(strftime(e.d - 6, '%Y%m%d') AS INTEGER) AND CAST(strftime(e.d, '%Y%m%d') AS INTEGER)
)
SELECT user_id AS behavior_id, action_type AS behavior_type, count(DISTINCT action_id) AS behavior_count,
       (SELECT strftime(d, '%Y-%m-%d') FROM e) AS cpt_date, 'user' AS count_type
FROM w GROUP BY user_id, action_type
UNION ALL
SELECT topic_id, action_type, count(DISTINCT action_id),
       (SELECT strftime(d, '%Y-%m-%d') FROM e), 'topic'
FROM w WHERE topic_id IS NOT NULL GROUP BY topic_id, action_type
