-- For every article the ten with the most similar sets of sessions, among those that share at least two.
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
), visits AS (
  SELECT DISTINCT session_id, article_id FROM fields WHERE session_id IS NOT NULL AND article_id IS NOT NULL
), articles AS (
  SELECT article_id, count(*) AS sessions FROM visits GROUP BY 1
), pairs AS (
  SELECT a.article_id, b.article_id AS related_article_id, count(*)::BIGINT AS shared_sessions
  FROM visits a JOIN visits b ON a.session_id = b.session_id AND a.article_id <> b.article_id
  GROUP BY 1, 2 HAVING count(*) > 1
), scored AS (
  SELECT p.*, shared_sessions / (a.sessions + b.sessions - shared_sessions) AS similarity
  FROM pairs p JOIN articles a ON a.article_id = p.article_id JOIN articles b ON b.article_id = related_article_id
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY article_id ORDER BY similarity DESC, related_article_id)::INT AS rank FROM scored
)
SELECT article_id, rank, related_article_id, shared_sessions, similarity FROM ranked WHERE rank <= 10
