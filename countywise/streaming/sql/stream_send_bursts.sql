WITH paused AS (
    SELECT *, epoch_us(sent_at) - epoch_us(lag(sent_at, 1, sent_at) OVER sends) AS pause
    FROM topic_messages
    WINDOW sends AS (PARTITION BY partition_id ORDER BY sent_at)
), numbered AS (
    SELECT *, sum((pause > 60e6)::INT) OVER (PARTITION BY partition_id ORDER BY sent_at) AS burst
    FROM paused
)
SELECT partition_id, min(sent_at) AS first_sent, max(sent_at) AS last_sent, count(*) AS deliveries,
       min(msg_offset) AS min_offset, max(msg_offset) AS max_offset
FROM numbered
GROUP BY partition_id, burst
