SELECT id, count(*) AS catalog_rows, count(DISTINCT (name, artists)) AS versions
FROM catalog_rows WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
