-- Detection lines after the timing marker (DuckDB).
WITH after AS (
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
)
SELECT * FROM detections
