-- Search messages for texts that are ingredient names (DuckDB).
SELECT DISTINCT ON (event_id) event_id, user_id AS key, text AS value, event_time
FROM chat_events WHERE kind = 'text' AND text IN (SELECT ingredient FROM ingredient_codes)
