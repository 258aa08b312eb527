-- Crawled pages with html, titled by their hit (else their own title, else ''), with the hit's snippet.
WITH h AS (SELECT DISTINCT ON (request_id, rank) request_id, rank, title, body FROM search_hits)
SELECT p.request_id, p.rank, p.url, coalesce(h.title, p.title, '') AS title, coalesce(h.body, '') AS snippet,
       p.domain, p.html
FROM crawled_pages p LEFT JOIN h USING (request_id, rank)
WHERE p.html IS NOT NULL
