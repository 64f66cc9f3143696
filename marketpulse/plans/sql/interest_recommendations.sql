-- Each user's 50 best listings on sale by the categories engaged with over seven days.
WITH e AS (SELECT try_strptime(CAST(max(day) AS VARCHAR), '%Y%m%d')::DATE AS d FROM topic_actions),
w AS (
    SELECT DISTINCT a.user_id, a.topic_id, a.action_id, a.action_type FROM topic_actions a, e
    WHERE a.day BETWEEN CAST(strftime(e.d - 6, '%Y%m%d') AS INTEGER) AND CAST(strftime(e.d, '%Y%m%d') AS INTEGER)
      AND a.topic_id IS NOT NULL
), ratings AS (
    SELECT user_id, topic_id,
           CAST(sum(CASE action_type WHEN 'view' THEN 1 WHEN 'like' THEN 2 WHEN 'collect' THEN 3 WHEN 'comment' THEN 3
                    WHEN 'share' THEN 4 WHEN 'chat' THEN 4 WHEN 'order' THEN 5 ELSE 0 END) AS DOUBLE) AS rating
    FROM w GROUP BY user_id, topic_id
), t AS (
    SELECT topic_id, lower(regexp_replace(tag, '^\s+|\s+$', '', 'g')) AS tag FROM (SELECT topic_id, unnest(tags) AS tag FROM topics)
), k AS (
    SELECT category, lower(regexp_replace(keyword, '^\s+|\s+$', '', 'g')) AS keyword
    FROM (SELECT category, unnest(keywords) AS keyword FROM tag_categories)
), tc AS (
    SELECT DISTINCT t.topic_id, k.category
    FROM t JOIN k ON length(k.keyword) > 0 AND length(t.tag) > 0 AND contains(t.tag, k.keyword)
), interests AS (
    SELECT r.user_id, tc.category, sum(r.rating) AS interest FROM ratings r JOIN tc ON tc.topic_id = r.topic_id GROUP BY ALL
), scores AS (
    SELECT i.user_id, tc.topic_id, sum(i.interest) AS score FROM interests i JOIN tc ON tc.category = i.category GROUP BY ALL
)
SELECT s.user_id, CAST(row_number() OVER (PARTITION BY s.user_id ORDER BY s.score DESC, p.topic_ctime DESC, p.topic_id) AS INTEGER) AS position,
       s.topic_id, s.score
FROM scores s JOIN topics p ON p.topic_id = s.topic_id
WHERE p.status = 'on_sale' AND s.score > 0 AND p.user_id IS DISTINCT FROM s.user_id
  AND NOT EXISTS (SELECT 1 FROM ratings r WHERE r.user_id = s.user_id AND r.topic_id = s.topic_id)
QUALIFY position <= 50
