-- Messages, distinct (key, value) payloads, re-deliveries and payloads delivered more than once.
WITH p AS (SELECT key, value, count(*) AS n FROM news_messages GROUP BY key, value)
SELECT coalesce(sum(n), 0)::BIGINT AS messages, count(*)::BIGINT AS distinct_payloads,
       coalesce(sum(n - 1), 0)::BIGINT AS repeated_deliveries, count(*) FILTER (WHERE n > 1)::BIGINT AS payloads_repeated
FROM p
