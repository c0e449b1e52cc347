-- Messages per decoding outcome; all four outcomes present.
WITH texts AS (
  SELECT value, try(decode(value)) AS txt FROM news_messages
), docs AS (
  SELECT value, txt, CASE WHEN json_valid(txt) AND json_type(txt::JSON) = 'OBJECT' THEN txt::JSON END AS doc FROM texts
), fields AS (
  SELECT value, doc,
         json_extract_string(doc, '$.user_id') AS user_id,
         json_extract_string(doc, '$.article_id') AS article_id,
         json_extract_string(doc, '$.timestamp') AS "timestamp",
         json_extract_string(doc, '$.category') AS category,
         json_extract_string(doc, '$.location') AS location,
         json_extract_string(doc, '$.device_type') AS device_type,
         json_extract_string(doc, '$.session_id') AS session_id
  FROM docs
), events AS (
  SELECT *,
         CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?')
              THEN timezone('UTC', try_cast(CASE WHEN regexp_matches("timestamp", '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN "timestamp" ELSE "timestamp" || 'Z' END AS TIMESTAMPTZ))
         END AS event_time
  FROM fields
), tagged AS (
  SELECT CASE WHEN value IS NULL THEN 'null_value' WHEN doc IS NULL THEN 'not_object'
              WHEN event_time IS NULL THEN 'no_event_time' ELSE 'ok' END AS outcome
  FROM events
), outcomes AS (
  SELECT * FROM (VALUES ('null_value', 1), ('not_object', 2), ('no_event_time', 3), ('ok', 4)) AS o(outcome, pos)
)
SELECT o.outcome, count(t.outcome)::BIGINT AS messages
FROM outcomes o LEFT JOIN tagged t ON t.outcome = o.outcome
GROUP BY o.outcome, o.pos ORDER BY o.pos
