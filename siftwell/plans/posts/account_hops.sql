WITH RECURSIVE paths (account, hops, via) USING KEY (account) AS (
    (SELECT dst, 0, NULL::VARCHAR FROM naming_links GROUP BY dst ORDER BY count(*) DESC, dst LIMIT 1)
    UNION ALL
    SELECT src, min(hops) + 1, min(dst)
    FROM paths JOIN naming_links ON dst = account
    WHERE src NOT IN (SELECT account FROM recurring.paths)
    GROUP BY src
)
SELECT * FROM paths
