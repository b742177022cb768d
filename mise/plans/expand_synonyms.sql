-- Searched names to recipes using the name or a synonym (DuckDB).
WITH keyed AS (
    SELECT TRY_CAST(t AS BIGINT) AS rid, *
    FROM (SELECT regexp_replace(recipe_id, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS t, * FROM recipe_docs)
    WHERE regexp_matches(t, '^[0-9]+$') AND TRY_CAST(t AS BIGINT) IS NOT NULL
),
recipe_ingredient AS (
    SELECT DISTINCT rid, i.name AS ingredient
    FROM (SELECT rid, unnest(ingredient) AS i FROM keyed)
    WHERE i.name IS NOT NULL AND i.name <> ''
),
searches AS (
    SELECT DISTINCT ON (event_id) event_id, user_id, text AS ingredient
    FROM chat_events
    WHERE kind = 'text' AND text IN (SELECT ingredient FROM ingredient_codes WHERE food_code IS NOT NULL)
),
synonyms AS (
    SELECT DISTINCT a.ingredient, b.ingredient AS synonym
    FROM ingredient_codes a JOIN ingredient_codes b ON a.food_code = b.food_code
    WHERE a.food_code IS NOT NULL
),
candidates AS (
    SELECT DISTINCT s.ingredient, r.rid
    FROM synonyms s JOIN recipe_ingredient r ON r.ingredient = s.synonym
    WHERE s.ingredient IN (SELECT ingredient FROM searches)
)
SELECT s.ingredient, r.rid AS recipe_id, list_sort(list(DISTINCT s.synonym)) AS matched_names
FROM synonyms s JOIN recipe_ingredient r ON r.ingredient = s.synonym
WHERE s.ingredient IN (SELECT ingredient FROM searches)
GROUP BY s.ingredient, r.rid
