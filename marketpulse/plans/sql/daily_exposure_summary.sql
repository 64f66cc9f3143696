-- Per log day: marked lines, exposures, distinct exposed users and topics.
WITH lines AS (
    SELECT row_number() OVER () AS line_id, value, log_day,
           regexp_extract(value, '(20[0-3][0-9]-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01]) ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])', 1) AS t,
           regexp_extract(value, '(\{.*\})', 1) AS p
    FROM rank_log
    WHERE contains(value, 'query index recommend topic time detail')
), parsed AS (
    SELECT line_id, value, log_day,
           CAST(epoch(try_strptime(NULLIF(t, ''), '%Y-%m-%d %H:%M:%S')) AS BIGINT) AS ts,
           NULLIF(p, '') AS p,
           CASE WHEN p <> '' AND json_valid(p) THEN CAST(p AS JSON) END AS j
    FROM lines
), fields AS (
    SELECT *,
           json_type(j, '$.reqForm') AS form_type,
           json_type(j, '$.respTopics') AS topics_type,
           json_type(j, '$.reqForm.userId') AS uid_type,
           json_extract_string(j, '$.reqForm.userId') AS uid_text
    FROM parsed
), users_of_lines AS (
    SELECT *,
           CASE WHEN form_type = 'OBJECT' THEN
               CASE WHEN uid_type IS NULL THEN 0
                    WHEN uid_type IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(uid_text AS BIGINT)
                    WHEN uid_type = 'VARCHAR' AND regexp_full_match(uid_text, '[+-]?[0-9]+') THEN TRY_CAST(uid_text AS BIGINT)
               END
           END AS user_id
    FROM fields
), elements AS (
    SELECT line_id, i, json_extract(j, '$.respTopics[' || i || ']') AS el
    FROM (SELECT line_id, j, unnest(range(CAST(json_array_length(j, '$.respTopics') AS BIGINT))) AS i
          FROM users_of_lines WHERE topics_type = 'ARRAY')
), element_ids AS (
    SELECT line_id, i,
           CASE WHEN json_type(el) <> 'OBJECT' THEN NULL
                WHEN json_type(el, '$.tid') IS NULL THEN 0
                WHEN json_type(el, '$.tid') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(el, '$.tid') AS BIGINT)
                WHEN json_type(el, '$.tid') = 'VARCHAR' AND regexp_full_match(json_extract_string(el, '$.tid'), '[+-]?[0-9]+')
                     THEN TRY_CAST(json_extract_string(el, '$.tid') AS BIGINT)
           END AS topic_id
    FROM elements
), first_bad AS (
    SELECT line_id, min(i) FILTER (WHERE topic_id IS NULL) AS bad_at, count(*) AS n FROM element_ids GROUP BY line_id
), judged AS (
    SELECT u.*, coalesce(f.bad_at, f.n, 0) AS kept,
           CASE WHEN ts IS NULL THEN 'no_time'
                WHEN u.p IS NULL THEN 'no_payload'
                WHEN j IS NULL THEN 'bad_json'
                WHEN form_type IS DISTINCT FROM 'OBJECT' THEN 'no_form'
                WHEN topics_type IS DISTINCT FROM 'ARRAY' THEN 'no_topics'
                WHEN user_id IS NULL THEN 'bad_user'
                WHEN NOT coalesce(ts > epoch(log_day) AND ts < epoch(log_day) + 86400, false) THEN 'out_of_day'
                WHEN coalesce(f.bad_at, f.n, 0) = 0 THEN 'empty'
           END AS reason
    FROM users_of_lines u LEFT JOIN first_bad f ON u.line_id = f.line_id
), exposures AS (
    SELECT jd.log_day, jd.user_id, e.topic_id, jd.ts AS request_time
    FROM judged jd JOIN element_ids e ON e.line_id = jd.line_id AND e.i < jd.kept
    WHERE jd.reason IS NULL
), per AS (
    SELECT log_day, count(*) AS exposures, count(DISTINCT user_id) AS users, count(DISTINCT topic_id) AS topics
    FROM exposures GROUP BY log_day
), marked AS (SELECT log_day, count(*) AS n FROM lines GROUP BY log_day)
SELECT d.log_day, coalesce(m.n, 0) AS marked_lines, coalesce(p.exposures, 0) AS exposures,
       coalesce(p.users, 0) AS users, coalesce(p.topics, 0) AS topics
FROM (SELECT DISTINCT log_day FROM rank_log) d
LEFT JOIN marked m ON m.log_day = d.log_day LEFT JOIN per p ON p.log_day = d.log_day
