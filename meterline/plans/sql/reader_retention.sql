-- Readers by the date of their first view, and how many of them have a view so many days later.
WITH texts AS (
  SELECT key, value, try(decode(value)) AS txt FROM news_messages
), docs AS (
  SELECT key, value, txt, CASE WHEN json_valid(txt) AND json_type(txt::JSON) = 'OBJECT' THEN txt::JSON END AS doc FROM texts
), fields AS (
  SELECT key, value, doc,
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
), views AS (
  SELECT DISTINCT * EXCLUDE (doc), event_time::DATE AS event_date FROM events WHERE event_time IS NOT NULL
), days AS (
  SELECT DISTINCT user_id, event_date FROM views WHERE user_id IS NOT NULL
), placed AS (
  SELECT user_id, event_date, min(event_date) OVER (PARTITION BY user_id) AS first_date FROM days
), counts AS (
  SELECT first_date, date_diff('day', first_date, event_date)::INT AS days_later, count(*)::BIGINT AS returned FROM placed GROUP BY 1, 2
)
SELECT first_date, days_later, max(returned) FILTER (days_later = 0) OVER (PARTITION BY first_date) AS readers, returned,
       returned / max(returned) FILTER (days_later = 0) OVER (PARTITION BY first_date) AS share
FROM counts
