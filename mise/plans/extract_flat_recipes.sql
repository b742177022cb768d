-- Site-b recipe records joined to their listing cards (DuckDB).
WITH latest_listing AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn
        FROM crawl_pages WHERE status = 200 AND kind = 'listing')
    WHERE rn = 1
),
bodies AS (
    SELECT site, split_part(url, '?', 1) AS listing_url,
           TRY_CAST(regexp_extract(url, '[?&]page=([0-9]+)', 1) AS INTEGER) AS page,
           regexp_replace(html, '(?is)<script\b.*?</script\s*>|<style\b.*?</style\s*>|<!--.*?-->', '', 'g') AS body
    FROM latest_listing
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
),
latest_recipe AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn
        FROM crawl_pages WHERE status = 200 AND kind = 'recipe' AND site = 'b')
    WHERE rn = 1
),
recipe_bodies AS (
    SELECT url, regexp_replace(html, '(?is)<script\b.*?</script\s*>|<style\b.*?</style\s*>|<!--.*?-->', '', 'g') AS body
    FROM latest_recipe
),
fields AS (
    SELECT url,
           replace(regexp_replace(regexp_replace(replace(replace(replace(replace(replace(replace(regexp_replace(CASE WHEN regexp_matches(body, '(?s)<section\b[^>]*class="intro"[^>]*>.*?<h1\b[^>]*>(.*?)</h1>') THEN regexp_extract(body, '(?s)<section\b[^>]*class="intro"[^>]*>.*?<h1\b[^>]*>(.*?)</h1>', 1) END, '<[^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&copy;', '©'), '&amp;', '&'), '[\r\n]', '', 'g'), '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '/', '_') AS recipe_name,
           regexp_replace(regexp_replace(replace(replace(replace(replace(replace(replace(regexp_replace(CASE WHEN regexp_matches(body, '(?s)<div\b[^>]*class="recipe-description"[^>]*>(.*?)</div>') THEN regexp_extract(body, '(?s)<div\b[^>]*class="recipe-description"[^>]*>(.*?)</div>', 1) END, '<[^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&copy;', '©'), '&amp;', '&'), '[\r\n]', '', 'g'), '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS description,
           regexp_replace(regexp_replace(replace(replace(replace(replace(replace(replace(regexp_replace(CASE WHEN regexp_matches(body, '(?s)<div\b[^>]*class="recipe-image"[^>]*>.*?<img\b[^>]*src="([^"]*)"') THEN regexp_extract(body, '(?s)<div\b[^>]*class="recipe-image"[^>]*>.*?<img\b[^>]*src="([^"]*)"', 1) END, '<[^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&copy;', '©'), '&amp;', '&'), '[\r\n]', '', 'g'), '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS img_url,
           regexp_replace(regexp_replace(replace(replace(replace(replace(replace(replace(regexp_replace(CASE WHEN regexp_matches(body, '(?s)<div\b[^>]*class="author"[^>]*data-author-id="([^"]*)"') THEN regexp_extract(body, '(?s)<div\b[^>]*class="author"[^>]*data-author-id="([^"]*)"', 1) END, '<[^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&copy;', '©'), '&amp;', '&'), '[\r\n]', '', 'g'), '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS author_id,
           regexp_replace(regexp_replace(replace(replace(replace(replace(replace(replace(regexp_replace(CASE WHEN regexp_matches(body, '(?s)data-author-id.*?<span\b[^>]*>([^<]*)</span>') THEN regexp_extract(body, '(?s)data-author-id.*?<span\b[^>]*>([^<]*)</span>', 1) END, '<[^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&copy;', '©'), '&amp;', '&'), '[\r\n]', '', 'g'), '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS author,
           regexp_replace(regexp_replace(replace(replace(replace(replace(replace(replace(regexp_replace(CASE WHEN regexp_matches(body, '(?s)<div\b[^>]*class="servings"[^>]*>.*?<span\b[^>]*>(.*?)</span>') THEN regexp_extract(body, '(?s)<div\b[^>]*class="servings"[^>]*>.*?<span\b[^>]*>(.*?)</span>', 1) END, '<[^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&copy;', '©'), '&amp;', '&'), '[\r\n]', '', 'g'), '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS servings,
           regexp_replace(regexp_replace(replace(replace(replace(replace(replace(replace(regexp_replace(CASE WHEN regexp_matches(body, '(?s)<span\b[^>]*class="cook-time"[^>]*>(.*?)</span>') THEN regexp_extract(body, '(?s)<span\b[^>]*class="cook-time"[^>]*>(.*?)</span>', 1) END, '<[^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&copy;', '©'), '&amp;', '&'), '[\r\n]', '', 'g'), '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS cooking_time,
           list_transform(regexp_extract_all(body, '(?s)<div\b[^>]*class="ingredient-line"[^>]*>(.*?)</div>', 1),
                          lambda x: regexp_replace(regexp_replace(replace(replace(replace(replace(replace(replace(regexp_replace(x, '<[^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&copy;', '©'), '&amp;', '&'), '[\r\n]', '', 'g'), '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS ingredient,
           list_transform(regexp_extract_all(body, '(?s)<p\b[^>]*class="step-text"[^>]*>(.*?)</p>', 1),
                          lambda x, i: CAST(i AS VARCHAR) || '. ' || regexp_replace(regexp_replace(replace(replace(replace(replace(replace(replace(regexp_replace(x, '<[^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&copy;', '©'), '&amp;', '&'), '[\r\n]', '', 'g'), '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS cooking_steps,
           regexp_replace(regexp_replace(replace(replace(replace(replace(replace(replace(regexp_replace(CASE WHEN regexp_matches(body, '(?s)<div\b[^>]*class="posted"[^>]*>.*?<time\b[^>]*>(.*?)</time>') THEN regexp_extract(body, '(?s)<div\b[^>]*class="posted"[^>]*>.*?<time\b[^>]*>(.*?)</time>', 1) END, '<[^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&copy;', '©'), '&amp;', '&'), '[\r\n]', '', 'g'), '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS datetime
    FROM recipe_bodies
)
SELECT DISTINCT string_split(c.listing_url, '/')[-1] AS subcategory_name, f.recipe_name, f.description,
       f.author_id, f.author, f.servings, f.cooking_time, f.ingredient, f.cooking_steps, f.datetime,
       f.url, f.img_url
FROM fields f JOIN listing_cards c ON c.url = f.url AND c.site = 'b'
WHERE f.recipe_name IS NOT NULL AND f.description IS NOT NULL AND f.img_url IS NOT NULL
  AND f.author_id IS NOT NULL AND f.author IS NOT NULL AND f.datetime IS NOT NULL
