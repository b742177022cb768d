-- Route of every distinct chat text event (DuckDB).
SELECT DISTINCT ON (event_id) event_id, user_id, text,
       CASE WHEN text = '小幫手' THEN 'help'
            WHEN text = '會員專區' THEN 'membership'
            WHEN text = '主題推薦' THEN 'theme_menu'
            WHEN text IN ('增肌減脂', '美白', '提神醒腦', '終結疲勞', '護眼營養') THEN 'theme'
            WHEN text IN (SELECT ingredient FROM ingredient_codes) THEN 'ingredient'
            ELSE 'unknown' END AS route,
       CAST(CASE text WHEN '增肌減脂' THEN 0 WHEN '美白' THEN 1 WHEN '提神醒腦' THEN 2
                      WHEN '終結疲勞' THEN 3 WHEN '護眼營養' THEN 4 END AS INTEGER) AS theme
FROM chat_events WHERE kind = 'text'
