-- Ingredient names at the smallest distance (0 or 1) from each unanswered text (DuckDB).
WITH plain AS (
    SELECT 'name' AS side, ingredient AS stored FROM ingredient_codes WHERE food_code IS NOT NULL
    UNION SELECT 'text', text FROM chat_events
    WHERE kind = 'text' AND text NOT IN ('小幫手', '會員專區', '主題推薦', '增肌減脂', '美白', '提神醒腦', '終結疲勞', '護眼營養')
      AND text NOT IN (SELECT ingredient FROM ingredient_codes)
),
formed AS (
    SELECT side, stored, regexp_replace(lower(translate(stored, '！＂＃＄％＆＇（）＊＋，－．／０１２３４５６７８９：；＜＝＞？＠ＡＢＣＤＥＦＧＨＩＪＫＬＭＮＯＰＱＲＳＴＵＶＷＸＹＺ［＼］＾＿｀ａｂｃｄｅｆｇｈｉｊｋｌｍｎｏｐｑｒｓｔｕｖｗｘｙｚ｛｜｝～　', '!"#$%&''()*+,-./0123456789:;<=>?@ABCDEFGHIJKLMNOPQRSTUVWXYZ[\]^_`abcdefghijklmnopqrstuvwxyz{|}~ ')), '[^\p{L}\p{N}_]', '', 'g') AS form
    FROM plain
),
names AS (SELECT form, min(stored) AS ingredient FROM formed WHERE side = 'name' AND form <> '' GROUP BY form),
words AS (SELECT trim(entry, E' \t\n\r　') AS form FROM lexicon WHERE list_name = 'dict'),
pairs AS (
    SELECT t.stored AS text, t.form AS a, n.form AS b, n.ingredient,
           -- characters that both begin with
           list_max(list_filter(range(0, least(length(t.form), length(n.form)) + 1), lambda k: left(t.form, k) = left(n.form, k))) AS p
    FROM formed t JOIN names n ON t.side = 'text' AND t.form <> '' AND abs(length(t.form) - length(n.form)) <= 1
),
measured AS (
    SELECT text, ingredient, a, b,
           CASE WHEN a = b THEN 0
                WHEN substr(a, p + 1) = substr(b, p + 2) OR substr(a, p + 2) = substr(b, p + 1) OR substr(a, p + 2) = substr(b, p + 2)
                     OR (substr(a, p + 1, 1) = substr(b, p + 2, 1) AND substr(a, p + 2, 1) = substr(b, p + 1, 1)
                         AND substr(a, p + 3) = substr(b, p + 3)) THEN 1 END AS distance
    FROM pairs
)
SELECT text, ingredient, CAST(distance AS INTEGER) AS distance
FROM measured
WHERE distance = 0 OR (distance = 1 AND length(a) >= 2 AND length(b) >= 2 AND a NOT IN (SELECT form FROM words))
QUALIFY distance = min(distance) OVER (PARTITION BY text)
