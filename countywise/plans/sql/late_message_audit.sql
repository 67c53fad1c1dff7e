SELECT partition_id,
       CASE WHEN late = 0 THEN 'on_time' WHEN late <= 60e6 THEN 'minute'
            WHEN late <= 3600e6 THEN 'hour' WHEN late <= 86400e6 THEN 'day'
            ELSE 'longer' END AS band,
       count(*) AS messages, max(late) AS max_late_micros
FROM (
    SELECT partition_id,
           max(micros) OVER (PARTITION BY partition_id ORDER BY msg_offset) - micros AS late
    FROM (SELECT DISTINCT partition_id, msg_offset, epoch_us(sent_at) AS micros FROM topic_messages)
)
GROUP BY 1, 2
