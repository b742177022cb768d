-- Site-a recipe records per listed sub-category (DuckDB).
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
latest_category AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn
        FROM crawl_pages WHERE status = 200 AND kind = 'category')
    WHERE rn = 1
),
category_bodies AS (
    SELECT site, regexp_replace(html, '(?is)<script\b.*?</script\s*>|<style\b.*?</style\s*>|<!--.*?-->', '', 'g') AS body
    FROM latest_category
),
groups AS (
    SELECT unnest(g[3:len(g) - 1]) AS grp
    FROM (SELECT string_split_regex(body, '<li\b[^>]*class="categories-all-parents"[^>]*>') AS g
          FROM category_bodies WHERE site = 'a')
),
links_a AS (
    SELECT replace(replace(replace(replace(replace(regexp_replace(regexp_replace(regexp_replace(regexp_extract(grp, '(?s)<h3\b[^>]*>(.*?)</h3>', 1), '<[^>]*>', '', 'g'), '[\r\n]', '', 'g'), '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&amp;', '&') AS category_name,
           unnest(regexp_extract_all(grp, '(?s)(<a\b[^>]*class="categories-all-child-link"[^>]*>.*?</a>)', 1)) AS a
    FROM groups
),
site_a AS (
    SELECT 'a' AS site, category_name,
           string_split(regexp_extract(a, 'href="([^"]*)"', 1), '/')[3] AS subcategory_id,
           replace(replace(replace(replace(replace(regexp_replace(regexp_replace(regexp_replace(a, '<[^>]*>', '', 'g'), '[\r\n]', '', 'g'), '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&amp;', '&') AS subcategory_name,
           'https://recipes-a.example' || regexp_extract(a, 'href="([^"]*)"', 1) AS url
    FROM links_a
),
blocks AS (
    SELECT regexp_extract(body, '(?s)<div\b[^>]*class="category-links"[^>]*>((?:\s*<div\b[^>]*>.*?</div>)*)', 1) AS block
    FROM category_bodies WHERE site = 'b'
),
site_b AS (
    SELECT 'b' AS site, CAST(NULL AS VARCHAR) AS category_name, CAST(NULL AS VARCHAR) AS subcategory_id,
           regexp_replace(replace(replace(replace(replace(replace(regexp_replace(a, '<[^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&amp;', '&'), '[ \t\n\x0B\f\r]', '', 'g') AS subcategory_name,
           'https://cook-b.example' || regexp_extract(a, 'href="([^"]*)"', 1) AS url
    FROM (SELECT unnest(regexp_extract_all(block, '(?s)(<a\b[^>]*>.*?</a>)', 1)) AS a FROM blocks)
),
latest_recipe AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn
        FROM crawl_pages WHERE status = 200 AND kind = 'recipe' AND site = 'a')
    WHERE rn = 1
),
recipe_bodies AS (
    SELECT url, regexp_replace(html, '(?is)<script\b.*?</script\s*>|<style\b.*?</style\s*>|<!--.*?-->', '', 'g') AS body
    FROM latest_recipe
),
raw AS (
    SELECT url,
           CASE WHEN regexp_matches(body, '(?s)<a\b[^>]*data-gallery="recipe-imgs"[^>]*href="([^"]*)"') THEN regexp_extract(body, '(?s)<a\b[^>]*data-gallery="recipe-imgs"[^>]*href="([^"]*)"', 1) END AS img_url,
           replace(replace(replace(replace(replace(replace(regexp_replace(CASE WHEN regexp_matches(body, '(?s)<section\b[^>]*class="description"[^>]*>\s*<p\b[^>]*>(.*?)</p>') THEN regexp_extract(body, '(?s)<section\b[^>]*class="description"[^>]*>\s*<p\b[^>]*>(.*?)</p>', 1) END, '<[^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&copy;', '©'), '&amp;', '&') AS description,
           CASE WHEN regexp_matches(body, '(?s)<div\b[^>]*class="author-name"[^>]*>\s*(<a\b[^>]*>.*?</a>)') THEN regexp_extract(body, '(?s)<div\b[^>]*class="author-name"[^>]*>\s*(<a\b[^>]*>.*?</a>)', 1) END AS author_a,
           CASE WHEN contains(body, 'class="ingredients-groups"')
                THEN substr(body, strpos(body, 'class="ingredients-groups"')) END AS block,
           list_transform(regexp_extract_all(body, '(?s)<figcaption\b[^>]*>\s*<p\b[^>]*>(.*?)</p>', 1),
                          lambda x, i: CAST(i AS VARCHAR) || '. ' || replace(replace(replace(replace(replace(replace(regexp_replace(x, '<[^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&copy;', '©'), '&amp;', '&')) AS cooking_steps,
           regexp_replace(replace(replace(replace(replace(replace(replace(regexp_replace(CASE WHEN regexp_matches(body, '(?s)<div\b[^>]*class="servings-info info-block"[^>]*>\s*<div\b[^>]*class="info-content"[^>]*>(.*?)</div>') THEN regexp_extract(body, '(?s)<div\b[^>]*class="servings-info info-block"[^>]*>\s*<div\b[^>]*class="info-content"[^>]*>(.*?)</div>', 1) END, '<[^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&copy;', '©'), '&amp;', '&'), '\n', '', 'g') AS servings,
           regexp_replace(replace(replace(replace(replace(replace(replace(regexp_replace(CASE WHEN regexp_matches(body, '(?s)<div\b[^>]*class="time-info info-block"[^>]*>\s*<div\b[^>]*class="info-content"[^>]*>(.*?)</div>') THEN regexp_extract(body, '(?s)<div\b[^>]*class="time-info info-block"[^>]*>\s*<div\b[^>]*class="info-content"[^>]*>(.*?)</div>', 1) END, '<[^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&copy;', '©'), '&amp;', '&'), '\n', '', 'g') AS cooking_time,
           CASE WHEN regexp_matches(body, '(?s)<div\b[^>]*class="recipe-detail-metas"[^>]*>.*?<time\b[^>]*datetime="([^"]*)"') THEN regexp_extract(body, '(?s)<div\b[^>]*class="recipe-detail-metas"[^>]*>.*?<time\b[^>]*datetime="([^"]*)"', 1) END AS datetime,
           coalesce(replace(replace(replace(replace(replace(replace(regexp_replace(CASE WHEN regexp_matches(body, '(?s)<span\b[^>]*class="stat-content"[^>]*>(.*?)</span>') THEN regexp_extract(body, '(?s)<span\b[^>]*class="stat-content"[^>]*>(.*?)</span>', 1) END, '<[^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&copy;', '©'), '&amp;', '&'), '0') AS like_stat,
           coalesce(regexp_replace(regexp_replace(replace(replace(replace(replace(replace(replace(regexp_replace(CASE WHEN regexp_matches(body, '(?s)<div\b[^>]*class="recipe-detail-meta-item"[^>]*>(.*?)</div>') THEN regexp_extract(body, '(?s)<div\b[^>]*class="recipe-detail-meta-item"[^>]*>(.*?)</div>', 1) END, '<[^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&copy;', '©'), '&amp;', '&'), '[\r\n]', '', 'g'), '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '0') AS preview
    FROM recipe_bodies
),
lists AS (
    SELECT *,
           replace(replace(replace(replace(replace(replace(regexp_replace(regexp_extract(author_a, '(?s)<a\b[^>]*>(.*?)</a>', 1), '<[^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&copy;', '©'), '&amp;', '&') AS author,
           string_split(regexp_extract(author_a, 'href="([^"]*)"', 1), '/')[-1] AS author_id,
           list_transform(regexp_extract_all(block, '(?s)<a\b[^>]*class="ingredient-search"[^>]*>(.*?)</a>', 1),
                          lambda x: replace(replace(replace(replace(replace(replace(replace(regexp_replace(x, '<[^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&copy;', '©'), '&amp;', '&'), '.', '、')) AS names,
           list_transform(regexp_extract_all(block, '(?s)<div\b[^>]*class="ingredient-unit"[^>]*>(.*?)</div>', 1),
                          lambda x: replace(replace(replace(replace(replace(replace(regexp_replace(x, '<[^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&copy;', '©'), '&amp;', '&')) AS amounts
    FROM raw
),
pairs AS (
    SELECT url, list_sort(list(struct_pack(i := i, name := names[i], amount := amounts[i]))) AS zipped
    FROM (SELECT url, names, amounts, unnest(range(1, least(len(names), len(amounts)) + 1)) AS i FROM lists)
    GROUP BY url
),
paired AS (
    SELECT url, list_transform(
               list_filter(zipped, lambda p: len(list_filter(zipped, lambda q: q.name = p.name AND q.i < p.i)) = 0),
               lambda p: {'name': p.name, 'amount': list_last(list_filter(zipped, lambda q: q.name = p.name)).amount})
           AS ingredient
    FROM pairs
),
records AS (
    SELECT l.url, l.img_url, l.description, l.author, l.author_id, coalesce(p.ingredient, []) AS ingredient,
           l.cooking_steps, l.servings, l.cooking_time, l.datetime, l.like_stat, l.preview
    FROM lists l LEFT JOIN paired p USING (url)
    WHERE l.img_url IS NOT NULL AND l.description IS NOT NULL AND l.author_a IS NOT NULL
      AND l.block IS NOT NULL AND l.servings IS NOT NULL AND l.cooking_time IS NOT NULL
      AND l.datetime IS NOT NULL
)
SELECT DISTINCT CAST(c.recipe_id AS VARCHAR) AS recipe_id, k.category_name, k.subcategory_id, k.subcategory_name,
       c.recipe_name, r.description, r.author_id, r.author, r.servings, r.cooking_time, r.ingredient,
       r.cooking_steps, r.like_stat, r.datetime, r.preview, r.url, r.img_url
FROM records r
JOIN listing_cards c ON c.url = r.url AND c.site = 'a'
JOIN site_a k ON k.url = c.listing_url
