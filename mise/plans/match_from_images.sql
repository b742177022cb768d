-- Five recipes per food photo from its detected ingredient (DuckDB).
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
),
valid_profiles AS (
    SELECT user_id, submitted_at,
           regexp_extract_all(style, '''([^'']*)''', 1) AS styles
    FROM profiles
    WHERE regexp_matches(job, '^\[\s*(''[^'']*''(\s*,\s*''[^'']*'')*)?\s*\]$') AND regexp_matches(style, '^\[\s*(''[^'']*''(\s*,\s*''[^'']*'')*)?\s*\]$')
),
styles AS (
    SELECT user_id, styles FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY submitted_at DESC, styles DESC) AS rn
        FROM valid_profiles)
    WHERE rn = 1
),
after AS (
    SELECT image_id, run_at, regexp_extract(output, 'milli-seconds\.([\s\S]*)$', 1) AS rest
    FROM detector_logs WHERE contains(output, 'milli-seconds.')
),
kept AS (
    SELECT image_id, run_at,
           list_filter(string_split_regex(rest, '\r?\n'),
                       lambda x: regexp_matches(x, '^(.*?):\s*([0-9]+)%$')
                            AND regexp_replace(regexp_extract(x, '^(.*?):\s*([0-9]+)%$', 1), '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> ''
                            AND TRY_CAST(regexp_extract(x, '^(.*?):\s*([0-9]+)%$', 2) AS INTEGER) IS NOT NULL) AS lines
    FROM after
),
detections AS (
    SELECT image_id, run_at, CAST(position AS INTEGER) AS position,
           regexp_replace(regexp_extract(line, '^(.*?):\s*([0-9]+)%$', 1), '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS label,
           CAST(regexp_extract(line, '^(.*?):\s*([0-9]+)%$', 2) AS INTEGER) AS confidence
    FROM (SELECT image_id, run_at, unnest(lines) AS line, unnest(range(1, len(lines) + 1)) AS position
          FROM kept)
),
latest AS (SELECT image_id, max(run_at) AS run_at FROM detector_logs GROUP BY image_id),
best AS (
    SELECT d.*, row_number() OVER (PARTITION BY d.image_id ORDER BY confidence DESC, position) AS rn
    FROM detections d JOIN latest l ON l.image_id = d.image_id AND l.run_at = d.run_at
),
names(label, ingredient) AS (VALUES ('Carrot', '紅蘿蔔'), ('Tomato', '番茄'), ('Cucumber', '黃瓜'),
                                    ('Cheese', '起司'), ('Cabbage', '甘藍')),
top_detections AS (
    SELECT b.image_id, b.label, b.confidence, n.ingredient
    FROM best b JOIN names n ON n.label = b.label WHERE rn = 1
),
image_searches AS (
    SELECT DISTINCT ON (e.event_id) e.event_id, e.user_id, e.image_id, t.ingredient
    FROM chat_events e JOIN top_detections t ON t.image_id = e.image_id
    WHERE e.kind = 'image'
      AND t.ingredient IN (SELECT ingredient FROM ingredient_codes WHERE food_code IS NOT NULL)
),
searches AS (SELECT event_id, user_id, ingredient FROM image_searches),
synonyms AS (
    SELECT DISTINCT a.ingredient, b.ingredient AS synonym
    FROM ingredient_codes a JOIN ingredient_codes b ON a.food_code = b.food_code
    WHERE a.food_code IS NOT NULL
),
candidates AS (
    SELECT DISTINCT s.ingredient, r.rid
    FROM synonyms s JOIN recipe_ingredient r ON r.ingredient = s.synonym
    WHERE s.ingredient IN (SELECT ingredient FROM searches)
),
subcategories AS (SELECT DISTINCT rid, subcategory_id FROM keyed),
scored AS (
    SELECT q.event_id, q.user_id, q.ingredient, c.rid, f.recipe_name, f.total,
           EXISTS (SELECT 1 FROM subcategories sc
                   WHERE sc.rid = c.rid AND list_contains(coalesce(st.styles, []), sc.subcategory_id)) AS preferred
    FROM searches q
    JOIN candidates c ON c.ingredient = q.ingredient
    JOIN facts f ON f.rid = c.rid
    LEFT JOIN styles st ON st.user_id = q.user_id
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY preferred DESC, total DESC, rid) AS rank
    FROM scored
)
SELECT event_id, user_id, (SELECT image_id FROM image_searches i WHERE i.event_id = ranked.event_id) AS image_id, ingredient, CAST(rank AS INTEGER) AS rank, rid AS recipe_id, recipe_name,
       preferred, total
FROM ranked WHERE rank <= 5
