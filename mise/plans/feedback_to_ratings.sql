-- Decodable feedback payloads as ratings (DuckDB).
SELECT DISTINCT ON (event_id) event_id, user_id,
       CAST(regexp_extract(postback, '^([0-9]+)_([15])$', 1) AS BIGINT) AS recipe_id,
       CAST(regexp_extract(postback, '^([0-9]+)_([15])$', 2) AS INTEGER) AS rating,
       event_time AS rated_at
FROM chat_events
WHERE kind = 'postback' AND regexp_matches(postback, '^[0-9]+_[15]$')
  AND TRY_CAST(regexp_extract(postback, '^([0-9]+)_', 1) AS BIGINT) <= 2147483647
