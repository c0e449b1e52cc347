-- Ten-minute windows with at least 20 views of an article, over five times its mean per window of the day before.
WITH texts AS (
  SELECT "timestamp" AS received, value, try(decode(value)) AS txt FROM news_messages
), docs AS (
  SELECT received, value, txt, CASE WHEN json_valid(txt) AND json_type(txt::JSON) = 'OBJECT' THEN txt::JSON END AS doc FROM texts
), fields AS (
  SELECT received, doc,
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
), on_time AS (
  SELECT article_id, time_bucket(INTERVAL '10 minutes', event_time) AS slot FROM events
  WHERE article_id IS NOT NULL AND received <= time_bucket(INTERVAL '10 minutes', event_time) + INTERVAL '20 minutes'
), counts AS (
  SELECT article_id, slot, count(*)::BIGINT AS count FROM on_time GROUP BY 1, 2
), compared AS (
  SELECT *, coalesce(sum(count) OVER (PARTITION BY article_id ORDER BY slot
    RANGE BETWEEN INTERVAL '24 hours' PRECEDING AND INTERVAL '10 minutes' PRECEDING), 0) / 144.0::DOUBLE AS usual_count FROM counts
)
SELECT {'start': slot, 'end': slot + INTERVAL '10 minutes'} AS "window", article_id, count, usual_count
FROM compared WHERE count >= 20 AND count > 5 * usual_count
