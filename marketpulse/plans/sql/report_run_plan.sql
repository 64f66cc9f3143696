-- Validated run parameters of each request with the defaults applied.
WITH p AS (
    SELECT request_id, job,
           CAST(CAST(requested_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS DATE) AS r,
           startday IS NULL OR startday = '' AS s_missing,
           endday IS NULL OR endday = '' AS e_missing,
           threshold IS NULL OR threshold = '' AS t_missing,
           month IS NULL OR month = '' AS m_missing,
           CASE WHEN regexp_full_match(replace(replace(startday, '-', ''), '/', ''), '[0-9]{8}')
                THEN try_strptime(replace(replace(startday, '-', ''), '/', ''), '%Y%m%d')::DATE END AS s,
           CASE WHEN regexp_full_match(replace(replace(endday, '-', ''), '/', ''), '[0-9]{8}')
                THEN try_strptime(replace(replace(endday, '-', ''), '/', ''), '%Y%m%d')::DATE END AS e,
           coalesce(regexp_full_match(threshold, '-?([0-9]+\.?[0-9]*|\.[0-9]+)'), false) AS t_ok,
           CASE WHEN regexp_full_match(substr(replace(replace(month, '-', ''), '/', ''), 1, 6), '[0-9]{4}(0[1-9]|1[0-2])')
                THEN make_date(CAST(substr(replace(replace(month, '-', ''), '/', ''), 1, 4) AS INTEGER),
                               CAST(substr(replace(replace(month, '-', ''), '/', ''), 5, 2) AS INTEGER), 1) END AS m,
           TRY_CAST(threshold AS DOUBLE) AS t
    FROM run_requests
), v AS (
    SELECT *,
        CASE job
            WHEN 'click_rate' THEN (s_missing AND e_missing) OR (s IS NOT NULL AND e IS NOT NULL AND s <= e)
            WHEN 'return_ratio' THEN (s_missing OR s IS NOT NULL) AND (e_missing OR e IS NOT NULL) AND (t_missing OR t_ok)
            WHEN 'active_ratio' THEN (t_missing OR t_ok) AND (m_missing OR m IS NOT NULL)
            ELSE false END AS valid
    FROM p
)
SELECT request_id, job, coalesce(valid, false) AS valid,
       CASE WHEN valid THEN CASE job
            WHEN 'click_rate' THEN CASE WHEN s_missing AND e_missing THEN r - 1 ELSE s END
            WHEN 'return_ratio' THEN CASE WHEN s_missing OR e_missing THEN r - 60 ELSE s END END END AS start_day,
       CASE WHEN valid THEN CASE job
            WHEN 'click_rate' THEN CASE WHEN s_missing AND e_missing THEN r - 1 ELSE e END
            WHEN 'return_ratio' THEN CASE WHEN s_missing OR e_missing THEN r ELSE e END END END AS end_day,
       CASE WHEN valid AND job = 'active_ratio' THEN coalesce(m, CAST(date_trunc('month', r) AS DATE)) END AS month_start,
       CAST(CASE WHEN valid THEN CASE job
            WHEN 'return_ratio' THEN CASE WHEN t_missing THEN 0.7 ELSE t END
            WHEN 'active_ratio' THEN CASE WHEN t_missing THEN 0.2 ELSE t END END END AS DOUBLE) AS threshold
FROM v
