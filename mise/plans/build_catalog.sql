-- Recipe-ingredient serving table from stored documents (DuckDB).
WITH keyed AS (
    SELECT TRY_CAST(t AS BIGINT) AS rid, *
    FROM (SELECT regexp_replace(recipe_id, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS t, * FROM recipe_docs)
    WHERE regexp_matches(t, '^[0-9]+$') AND TRY_CAST(t AS BIGINT) IS NOT NULL
),
parts AS (
    SELECT rid, recipe_name, img_url, subcategory_id,
           replace(regexp_replace(like_stat, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',', '') AS s,
           replace(string_split(preview, ' ')[1], ',', '') AS v0,
           string_split(preview, ' ')[2] AS v1
    FROM keyed
),
parsed AS (
    SELECT *,
           CASE
               WHEN s LIKE '%萬' THEN CASE WHEN regexp_matches(s, '^[0-9]+(\.[0-9]+)?萬$')
                   THEN CAST(trunc(CAST(regexp_extract(s, '^([0-9]+(\.[0-9]+)?)萬$', 1) AS DECIMAL(38, 6)) * 10000) AS BIGINT) END
               WHEN s LIKE '%.%' THEN CASE WHEN regexp_matches(s, '^[0-9]*\.[0-9]+$|^[0-9]+\.[0-9]*$')
                   THEN CAST(trunc(CAST(s AS DECIMAL(38, 6)) * 10000) AS BIGINT) END
               WHEN regexp_matches(s, '^[0-9]+$') THEN TRY_CAST(s AS BIGINT)
           END AS likes,
           CASE WHEN regexp_matches(v0, '^[0-9]+(\.[0-9]+)?$') THEN
               CASE WHEN coalesce(starts_with(v1, '萬'), false)
                    THEN CAST(trunc(CAST(v0 AS DECIMAL(38, 6)) * 10000) AS BIGINT)
                    ELSE CAST(trunc(CAST(v0 AS DECIMAL(38, 6))) AS BIGINT) END
           END AS views
    FROM parts
),
facts AS (
    SELECT rid, min(recipe_name) AS recipe_name, min(img_url) AS img_url,
           coalesce(max(likes), 0) + coalesce(max(views), 0) AS total
    FROM parsed GROUP BY rid
),
recipe_ingredient AS (
    SELECT DISTINCT rid, i.name AS ingredient
    FROM (SELECT rid, unnest(ingredient) AS i FROM keyed)
    WHERE i.name IS NOT NULL AND i.name <> ''
)
SELECT r.rid AS recipe_id, f.recipe_name, r.ingredient
FROM recipe_ingredient r JOIN facts f USING (rid)
