-- The four click-rate counts per log day and horizon 5 and 7.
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
), views AS (
    SELECT try_strptime(CAST(day AS VARCHAR), '%Y%m%d')::DATE AS day, distinct_id AS user_id,
           CASE event WHEN 'ViewTopic' THEN properties.topic_id ELSE properties.commodityid END AS topic_id
    FROM app_events
    WHERE event IN ('ViewTopic', 'commodityDetail') AND length(distinct_id) <= 8
), grid AS (
    SELECT day, horizon
    FROM (SELECT unnest(generate_series(min(log_day), max(log_day), INTERVAL 1 DAY))::DATE AS day FROM rank_log),
         (VALUES (5), (7)) h(horizon)
), acc AS (
    SELECT user_id, max(user_ctime) AS ctime FROM users WHERE user_id IS NOT NULL GROUP BY user_id
), vcount AS (
    SELECT day, TRY_CAST(user_id AS BIGINT) AS uid, topic_id, count(*) AS v FROM views GROUP BY ALL
), evc AS (
    SELECT e.log_day AS day, e.user_id, e.topic_id, coalesce(vc.v, 0) AS v, acc.ctime
    FROM exposures e
    LEFT JOIN vcount vc ON vc.day = e.log_day AND vc.uid = e.user_id AND vc.topic_id = e.topic_id
    LEFT JOIN acc ON acc.user_id = e.user_id
), ins AS (
    SELECT g.day, g.horizon, count(evc.day) AS exp_in, CAST(coalesce(sum(evc.v), 0) AS BIGINT) AS view_in,
           CAST(coalesce(sum(CASE WHEN evc.day IS NOT NULL THEN greatest(evc.v, 1) END), 0) AS BIGINT) AS joined
    FROM grid g LEFT JOIN evc ON evc.day = g.day AND evc.ctime > epoch(g.day) - g.horizon * 86400
    GROUP BY g.day, g.horizon
), shorts AS (
    SELECT log_day AS day, count(*) FILTER (WHERE length(CAST(user_id AS VARCHAR)) <= 8) AS exp_short
    FROM exposures GROUP BY log_day
), vtot AS (
    SELECT day, count(*) AS views FROM views GROUP BY day
), comps AS (
    SELECT i.day, CAST(i.horizon AS INTEGER) AS horizon, i.exp_in, i.view_in,
           coalesce(s.exp_short, 0) - i.exp_in AS exp_out, coalesce(vt.views, 0) - i.view_in AS view_out,
           i.joined, coalesce(vt.views, 0) AS views
    FROM ins i LEFT JOIN shorts s ON s.day = i.day LEFT JOIN vtot vt ON vt.day = i.day
)
SELECT day, horizon, exp_in, view_in, exp_out, view_out FROM comps
