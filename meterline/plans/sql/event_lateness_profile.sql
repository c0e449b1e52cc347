-- Messages per arrival-delay class: broker receive time minus the event time.
WITH texts AS (
  SELECT timezone('UTC', "timestamp") AS received_at, try(decode(value)) AS txt FROM news_messages
), docs AS (
  SELECT received_at, CASE WHEN json_valid(txt) AND json_type(txt::JSON) = 'OBJECT' THEN txt::JSON END AS doc FROM texts
), stamped AS (
  SELECT received_at, json_extract_string(doc, '$.timestamp') AS ts FROM docs
), events AS (
  SELECT received_at,
         CASE WHEN regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?')
              THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(ts, '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN ts ELSE ts || 'Z' END AS TIMESTAMPTZ))
         END AS event_time
  FROM stamped
), classed AS (
  SELECT CASE WHEN event_time IS NULL THEN 'no_event_time'
              WHEN epoch_us(received_at) - epoch_us(event_time) < 0 THEN 'early'
              WHEN epoch_us(received_at) - epoch_us(event_time) < 60000000 THEN '0-1 min'
              WHEN epoch_us(received_at) - epoch_us(event_time) < 600000000 THEN '1-10 min'
              WHEN epoch_us(received_at) - epoch_us(event_time) < 3600000000 THEN '10-60 min'
              WHEN epoch_us(received_at) - epoch_us(event_time) < 86400000000 THEN '1-24 h'
              ELSE '1 day or more' END AS lateness
  FROM events
), classes AS (
  SELECT * FROM (VALUES (1, 'no_event_time'), (2, 'early'), (3, '0-1 min'), (4, '1-10 min'), (5, '10-60 min'),
                        (6, '1-24 h'), (7, '1 day or more')) AS c(position, lateness)
)
SELECT c.position::INT AS position, c.lateness, count(k.lateness)::BIGINT AS messages
FROM classes c LEFT JOIN classed k ON k.lateness = c.lateness
GROUP BY c.position, c.lateness ORDER BY c.position
