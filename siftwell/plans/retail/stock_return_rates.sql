SELECT stockcode,
       coalesce(sum(quantity) FILTER (quantity > 0), 0)::BIGINT AS units_sold,
       coalesce(sum(-quantity) FILTER (quantity < 0), 0)::BIGINT AS units_returned,
       units_returned / nullif(units_sold, 0) AS return_rate
FROM sales WHERE stockcode IS NOT NULL GROUP BY stockcode
