-- Every listing with open validity: both stamps null when no times are given.
SELECT topic_id, user_id, title, tags, price_cents, topic_ctime, status,
       CAST(NULL AS TIMESTAMP) AS dim_valid_time, CAST(NULL AS TIMESTAMP) AS dim_invalid_time
FROM topics
