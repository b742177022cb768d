-- Feedback messages, one per event (DuckDB).
SELECT DISTINCT ON (event_id) event_id, user_id AS key, postback AS value, event_time
FROM chat_events WHERE kind = 'postback'
