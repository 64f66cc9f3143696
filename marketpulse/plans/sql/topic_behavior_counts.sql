-- Distinct actions per topic and type over the seven days ending at the newest action day.
WITH e AS (SELECT try_strptime(CAST(max(day) AS VARCHAR), '%Y%m%d')::DATE AS d FROM topic_actions),
w AS (
    SELECT a.* FROM topic_actions a, e
    WHERE a.day BETWEEN CAST(strftime(e.d - 6, '%Y%m%d') AS INTEGER) AND CAST(strftime(e.d, '%Y%m%d') AS INTEGER)
      AND a.topic_id IS NOT NULL
)
SELECT topic_id, action_type AS behavior_type, count(DISTINCT action_id) AS behavior_count,
       (SELECT strftime(d, '%Y-%m-%d') FROM e) AS cpt_date
FROM w GROUP BY topic_id, action_type
