-- Categories whose trimmed, lower-cased keyword occurs in a trimmed, lower-cased tag.
WITH t AS (
    SELECT topic_id, lower(regexp_replace(tag, '^\s+|\s+$', '', 'g')) AS tag
    FROM (SELECT topic_id, unnest(tags) AS tag FROM topics)
), k AS (
    SELECT category, lower(regexp_replace(keyword, '^\s+|\s+$', '', 'g')) AS keyword
    FROM (SELECT category, unnest(keywords) AS keyword FROM tag_categories)
)
SELECT DISTINCT t.topic_id, k.category
FROM t JOIN k ON length(k.keyword) > 0 AND length(t.tag) > 0 AND contains(t.tag, k.keyword)
