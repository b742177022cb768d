-- Every chat event row as read by the stream (DuckDB).
SELECT * FROM chat_events
