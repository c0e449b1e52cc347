-- Visits per user, ended by more than 30 minutes without a view.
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
), marked AS (
  SELECT *, coalesce(event_time > lag(event_time) OVER w + INTERVAL '30 minutes', true)::INT AS opens
  FROM views WHERE user_id IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY event_time)
), numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY event_time RANGE UNBOUNDED PRECEDING) AS visit FROM marked
), started AS (
  SELECT *, min(event_time) OVER (PARTITION BY user_id, visit) AS visit_start FROM numbered
)
SELECT user_id, visit_start, max(event_time) AS visit_end, count(*)::BIGINT AS views,
       count(DISTINCT article_id)::BIGINT AS articles, min(article_id) FILTER (WHERE event_time = visit_start) AS entry_article
FROM started GROUP BY user_id, visit, visit_start
