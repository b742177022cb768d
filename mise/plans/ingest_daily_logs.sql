-- Rating history after ingesting every daily file (DuckDB).
WITH trimmed AS (
    SELECT regexp_replace(user_id, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS u, regexp_replace(recipe_id, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS r, regexp_replace(rating, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS g,
           regexp_replace(date_time, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS d, regexp_replace(log_day, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS l
    FROM rating_log
),
read_rating_logs AS (
    SELECT u AS user_id, CAST(r AS INTEGER) AS recipe_id, CAST(g AS INTEGER) AS rating,
           try_strptime(replace(regexp_replace(d, 'Z$', ''), 'T', ' '), '%Y-%m-%d %H:%M:%S') AS rated_at,
           CAST(l AS DATE) AS log_day
    FROM trimmed
    WHERE coalesce(u, '') <> ''
      AND regexp_matches(r, '^[0-9]+$') AND TRY_CAST(r AS BIGINT) <= 2147483647
      AND regexp_matches(g, '^[0-9]+$') AND TRY_CAST(g AS BIGINT) BETWEEN 1 AND 5
      AND regexp_matches(d, '^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}|T\d{2}:\d{2}:\d{2}Z?)$')
      AND try_strptime(replace(regexp_replace(d, 'Z$', ''), 'T', ' '), '%Y-%m-%d %H:%M:%S') IS NOT NULL
      AND regexp_matches(l, '^\d{4}-\d{2}-\d{2}$') AND TRY_CAST(l AS DATE) IS NOT NULL
),
latest_ratings AS (
    SELECT user_id, recipe_id, rating, rated_at FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id, recipe_id
                                     ORDER BY rated_at DESC, rating DESC) AS rn
        FROM read_rating_logs)
    WHERE rn = 1
)
SELECT * FROM read_rating_logs
