-- Distinct actions and users per category and type over seven days.
WITH e AS (SELECT try_strptime(CAST(max(day) AS VARCHAR), '%Y%m%d')::DATE AS d FROM topic_actions),
w AS (
    SELECT a.* FROM topic_actions a, e
    WHERE a.day BETWEEN CAST(strftime(e.d - 6, '%Y%m%d') AS INTEGER) AND CAST(strftime(e.d, '%Y%m%d') AS INTEGER)
      AND a.topic_id IS NOT NULL
), t AS (
    SELECT topic_id, lower(regexp_replace(tag, '^\s+|\s+$', '', 'g')) AS tag
    FROM (SELECT topic_id, unnest(tags) AS tag FROM topics)
), k AS (
    SELECT category, lower(regexp_replace(keyword, '^\s+|\s+$', '', 'g')) AS keyword
    FROM (SELECT category, unnest(keywords) AS keyword FROM tag_categories)
), tc AS (
    SELECT DISTINCT t.topic_id, k.category
    FROM t JOIN k ON length(k.keyword) > 0 AND length(t.tag) > 0 AND contains(t.tag, k.keyword)
)
SELECT tc.category, w.action_type, count(DISTINCT w.action_id) AS actions, count(DISTINCT w.user_id) AS users
FROM w JOIN tc ON w.topic_id = tc.topic_id
GROUP BY tc.category, w.action_type
