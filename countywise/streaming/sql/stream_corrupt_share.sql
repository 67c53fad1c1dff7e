SELECT time_bucket(INTERVAL 15 MINUTE, sent_at) - to_minutes(minutes) AS window_start,
       count(*) AS deliveries, count(*) FILTER (is_corrupt) AS corrupt_rows,
       corrupt_rows / deliveries AS corrupt_share
FROM (SELECT *, unnest([0, 15, 30, 45]) AS minutes FROM {{decoded_messages}})
GROUP BY 1
