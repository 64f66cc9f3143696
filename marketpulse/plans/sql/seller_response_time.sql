-- Seconds from a buyer's first chat about a listing to the buyer's next order of it, per seller.
WITH chats AS (
    SELECT user_id, topic_id, CAST(floor(epoch(min(action_time))) AS BIGINT) AS chat
    FROM topic_actions WHERE action_type = 'chat' AND topic_id IS NOT NULL GROUP BY user_id, topic_id
), firsts AS (
    SELECT o.topic_user_id AS seller_id, o.order_ctime - c.chat AS wait
    FROM user_orders o JOIN chats c ON o.user_id = c.user_id AND o.topic_id = c.topic_id AND o.order_ctime >= c.chat
    QUALIFY row_number() OVER (PARTITION BY o.user_id, o.topic_id ORDER BY o.order_ctime, o.order_id) = 1
)
SELECT seller_id, count(*) AS orders, avg(wait) AS mean_seconds, median(wait) AS median_seconds FROM firsts GROUP BY seller_id
