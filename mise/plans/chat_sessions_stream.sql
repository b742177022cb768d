-- Visits: a user's events less than 30 minutes apart (DuckDB).
WITH events AS (SELECT DISTINCT ON (event_id) * FROM chat_events),
marked AS (
    SELECT *, coalesce(event_time - lag(event_time) OVER by_time >= INTERVAL 30 MINUTE, true) AS fresh
    FROM events WINDOW by_time AS (PARTITION BY user_id ORDER BY event_time, event_id)
),
numbered AS (SELECT *, sum(fresh::INTEGER) OVER (PARTITION BY user_id ORDER BY event_time, event_id) AS visit FROM marked),
menu AS (SELECT unnest(['小幫手', '會員專區', '主題推薦', '增肌減脂', '美白', '提神醒腦', '終結疲勞', '護眼營養']) AS word)
SELECT user_id, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS events,
       count(*) FILTER (kind = 'text' AND text NOT IN (SELECT word FROM menu)
                        AND text IN (SELECT ingredient FROM ingredient_codes)) AS searches,
       count(*) FILTER (kind = 'text' AND (text IS NULL OR (text NOT IN (SELECT word FROM menu)
                        AND text NOT IN (SELECT ingredient FROM ingredient_codes)))) AS unanswered,
       count(*) FILTER (kind = 'postback' AND regexp_matches(postback, '^[0-9]+_5$')
                        AND TRY_CAST(regexp_extract(postback, '^([0-9]+)_', 1) AS BIGINT) <= 2147483647) AS liked
FROM numbered GROUP BY user_id, visit
