-- Five recipes per health theme with images (DuckDB).
WITH grouped AS (
    SELECT theme, recipe_id, min(regexp_replace(recipe_name, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS recipe_name
    FROM recipe_groups GROUP BY theme, recipe_id
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY theme ORDER BY recipe_id) AS rank FROM grouped),
images AS (
    SELECT TRY_CAST(t AS BIGINT) AS rid, min(img_url) AS img_url
    FROM (SELECT regexp_replace(recipe_id, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS t, img_url FROM recipe_docs)
    WHERE regexp_matches(t, '^[0-9]+$') GROUP BY 1
),
names(theme_name, theme) AS (VALUES ('增肌減脂', 0), ('美白', 1), ('提神醒腦', 2), ('終結疲勞', 3), ('護眼營養', 4)),
theme_lists AS (
    SELECT r.theme, n.theme_name, CAST(r.rank AS INTEGER) AS rank, r.recipe_id, r.recipe_name, i.img_url
    FROM ranked r JOIN names n ON n.theme = r.theme LEFT JOIN images i ON i.rid = r.recipe_id
    WHERE r.rank <= 5
)
SELECT * FROM theme_lists
