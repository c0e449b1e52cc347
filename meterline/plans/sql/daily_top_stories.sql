-- The ten most viewed articles per day and location, without users sending more than 20 views in that minute.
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
), bots AS (
  SELECT user_id, time_bucket(INTERVAL '1 minute', event_time) AS minute FROM events
  WHERE event_time IS NOT NULL AND user_id IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 20
), counts AS (
  SELECT event_date, location, article_id, count(*)::BIGINT AS views, count(DISTINCT user_id)::BIGINT AS readers
  FROM views v WHERE article_id IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM bots b WHERE b.user_id = v.user_id AND b.minute = time_bucket(INTERVAL '1 minute', v.event_time))
  GROUP BY 1, 2, 3
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY event_date, location ORDER BY views DESC, article_id)::INT AS rank FROM counts
)
SELECT event_date, location, rank, article_id, views, readers FROM ranked WHERE rank <= 10
