-- Ingredient corpus: cleaned ingredient names per recipe, in page order (DuckDB).
WITH keyed AS (
    SELECT TRY_CAST(t AS BIGINT) AS rid, ingredient
    FROM (SELECT regexp_replace(recipe_id, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS t, ingredient FROM recipe_docs)
    WHERE regexp_matches(t, '^[0-9]+$') AND TRY_CAST(t AS BIGINT) IS NOT NULL
),
canonical AS (SELECT rid, min(ingredient) AS ingredient FROM keyed GROUP BY rid),
tokens AS (
    SELECT rid, list_filter(list_transform(coalesce(ingredient, []), lambda x: regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(translate(x.name, '！＂＃＄％＆＇（）＊＋，－．／０１２３４５６７８９：；＜＝＞？＠ＡＢＣＤＥＦＧＨＩＪＫＬＭＮＯＰＱＲＳＴＵＶＷＸＹＺ［＼］＾＿｀ａｂｃｄｅｆｇｈｉｊｋｌｍｎｏｐｑｒｓｔｕｖｗｘｙｚ｛｜｝～　', '!"#$%&''()*+,-./0123456789:;<=>?@ABCDEFGHIJKLMNOPQRSTUVWXYZ[\]^_`abcdefghijklmnopqrstuvwxyz{|}~ '), '(?s)\(.*\)', '', 'g'), '(?s)【.*】', '', 'g'), '[^\p{L}\p{N}_]', '', 'g'), '[A-Za-z]', '', 'g'), '[0-9]', '', 'g')),
                            lambda t: t IS NOT NULL AND t <> '') AS tokens
    FROM canonical
)
SELECT rid AS recipe_id, tokens FROM tokens WHERE len(tokens) > 0
