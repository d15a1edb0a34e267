WITH lines AS (SELECT * FROM sales WHERE stockcode IS NOT NULL AND quantity IS NOT NULL),
days AS (
    SELECT stockcode, first(day ORDER BY units DESC, day) AS best_day, max(units) AS best_day_quantity
    FROM (SELECT stockcode, invoiced_at::DATE AS day, sum(quantity)::BIGINT AS units
          FROM lines WHERE invoiced_at IS NOT NULL GROUP BY ALL)
    GROUP BY stockcode
),
countries AS (
    SELECT stockcode,
           first(country ORDER BY units DESC, country) AS best_country,
           max(units) AS best_country_quantity,
           first(country ORDER BY units, country) AS worst_country,
           min(units) AS worst_country_quantity
    FROM (SELECT stockcode, country, sum(quantity)::BIGINT AS units
          FROM lines WHERE country IS NOT NULL GROUP BY ALL)
    GROUP BY stockcode
)
SELECT *
FROM (SELECT stockcode, sum(quantity)::BIGINT AS quantity FROM lines GROUP BY stockcode)
LEFT JOIN days USING (stockcode)
LEFT JOIN countries USING (stockcode)
