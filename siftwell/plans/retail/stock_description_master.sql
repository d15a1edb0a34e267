WITH prevailing AS (
    SELECT stockcode, description, count(*) AS uses
    FROM sales WHERE description <> '' GROUP BY stockcode, description
    QUALIFY row_number() OVER (PARTITION BY stockcode ORDER BY count(*) DESC, description) = 1
)
SELECT stockcode, description, coalesce(uses, 0) AS description_lines, variants, lines
FROM (
    SELECT stockcode, count(DISTINCT nullif(description, '')) AS variants, count(*) AS lines
    FROM sales WHERE stockcode IS NOT NULL GROUP BY stockcode
)
LEFT JOIN prevailing USING (stockcode)
