-- The latest search of the same user in the 24 hours up to each feedback press (DuckDB).
WITH events AS (SELECT DISTINCT ON (event_id) * FROM chat_events),
searches AS (SELECT * FROM events WHERE kind = 'text' AND text IN (SELECT ingredient FROM ingredient_codes)),
presses AS (
    SELECT event_id, user_id, TRY_CAST(regexp_extract(postback, '^([0-9]+)_', 1) AS BIGINT) AS recipe_id,
           CAST(right(postback, 1) AS INTEGER) AS rating, event_time AS rated_at
    FROM events WHERE kind = 'postback' AND regexp_matches(postback, '^[0-9]+_[15]$')
)
SELECT p.event_id, p.user_id, recipe_id, rating, rated_at, s.event_id AS search_id, s.text AS ingredient
FROM presses p JOIN searches s ON p.user_id = s.user_id AND s.event_time BETWEEN rated_at - INTERVAL 24 HOUR AND rated_at
WHERE recipe_id <= 2147483647
QUALIFY row_number() OVER (PARTITION BY p.event_id ORDER BY s.event_time DESC, s.event_id DESC) = 1
