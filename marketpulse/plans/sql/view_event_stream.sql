-- The streamed view table equals the views of every day.
SELECT try_strptime(CAST(day AS VARCHAR), '%Y%m%d')::DATE AS day,
       distinct_id AS user_id,
       CASE event WHEN 'ViewTopic' THEN properties.topic_id ELSE properties.commodityid END AS topic_id
FROM app_events
WHERE event IN ('ViewTopic', 'commodityDetail') AND length(distinct_id) <= 8
