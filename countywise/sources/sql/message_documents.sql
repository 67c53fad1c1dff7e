-- Each delivery with its value as a JSON object; null if it is none.
SELECT * EXCLUDE (text), CASE WHEN try(json_type(text)) = 'OBJECT' THEN text::JSON END AS document
FROM (SELECT *, try(decode(value)) AS text FROM topic_messages)
