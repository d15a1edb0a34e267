SELECT languange AS language, count(*) AS records FROM scraped_posts GROUP BY languange
