-- Recipe cards on the latest fetch of each listing page (DuckDB).
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn
        FROM crawl_pages WHERE status = 200 AND kind = 'listing')
    WHERE rn = 1
),
bodies AS (
    SELECT site, split_part(url, '?', 1) AS listing_url,
           TRY_CAST(regexp_extract(url, '[?&]page=([0-9]+)', 1) AS INTEGER) AS page,
           regexp_replace(html, '(?is)<script\b.*?</script\s*>|<style\b.*?</style\s*>|<!--.*?-->', '', 'g') AS body
    FROM latest
),
found AS (
    SELECT site, listing_url, page,
           CASE WHEN site = 'a'
                THEN regexp_extract_all(body, '(?s)(<li\b[^>]*class="browse-recipe-item"[^>]*>.*?</li>)', 1)
                ELSE regexp_extract_all(body, '(?s)(<li\b[^>]*class="ranked-list__item"[^>]*>.*?</li>)', 1)
           END AS cards
    FROM bodies
),
cards AS (
    SELECT site, listing_url, page, unnest(cards) AS card, unnest(range(1, len(cards) + 1)) AS position
    FROM found
),
listing_cards AS (
    SELECT site, listing_url, page, CAST(position AS INTEGER) AS position,
           CASE WHEN site = 'a'
                THEN 'https://recipes-a.example' || regexp_extract(card, '(?s)<a\b[^>]*\bhref="([^"]*)"', 1)
                ELSE 'https://cook-b.example' || regexp_extract(card, '(?s)<a\b[^>]*class="media"[^>]*\bhref="([^"]*)"', 1)
           END AS url,
           CASE WHEN site = 'a'
                THEN TRY_CAST(regexp_extract(card, 'data-recipe-id="([^"]*)"', 1) AS BIGINT) END AS recipe_id,
           CASE WHEN site = 'a'
                THEN regexp_replace(regexp_replace(regexp_extract(card, '(?s)<h2\b[^>]*class="browse-recipe-name"[^>]*>(.*?)</h2>', 1), '<[^>]*>', '', 'g'), '[ \r\n]', '', 'g')
                ELSE trim(regexp_replace(regexp_extract(card, '(?s)<a\b[^>]*class="media"[^>]*>(.*?)</a>', 1), '<[^>]*>', '', 'g'), ' ' || chr(9) || chr(10) || chr(13) || chr(12288))
           END AS recipe_name
    FROM cards
)
SELECT * FROM listing_cards
