SELECT CAST(row_number() OVER (ORDER BY views DESC, page_url COLLATE "binary" ASC) AS INTEGER) AS rank, page_url, views
FROM (SELECT page_url, count(*) AS views FROM fct_web_events WHERE page_url IS NOT NULL GROUP BY page_url)
QUALIFY rank <= 20
