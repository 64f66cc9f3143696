-- Request days read as dates when eight digits remain after removing '-' and '/'.
SELECT request_id,
       CASE WHEN regexp_full_match(replace(replace(startday, '-', ''), '/', ''), '[0-9]{8}')
            THEN try_strptime(replace(replace(startday, '-', ''), '/', ''), '%Y%m%d')::DATE END AS start_day,
       CASE WHEN regexp_full_match(replace(replace(endday, '-', ''), '/', ''), '[0-9]{8}')
            THEN try_strptime(replace(replace(endday, '-', ''), '/', ''), '%Y%m%d')::DATE END AS end_day
FROM run_requests
