SELECT DISTINCT partition_id, msg_offset, sent_at, is_corrupt, fips_county, cases_asd, pop
FROM {{decoded_messages}}
