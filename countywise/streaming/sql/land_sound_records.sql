SELECT * EXCLUDE (partition_id, msg_offset, sent_at, is_corrupt)
FROM {{decoded_messages}}
WHERE NOT is_corrupt
