WITH RECURSIVE accounts AS (
    SELECT account, count(*) FILTER (named) AS named_by, count(*) FILTER (NOT named) AS names,
           count(*) OVER () AS n
    FROM (SELECT src AS account, false AS named FROM naming_links
          UNION ALL SELECT dst, true FROM naming_links)
    GROUP BY account
),
steps (step, account, names, score) AS (
    SELECT 0, account, names, 1 / n FROM accounts
    UNION ALL
    SELECT s.step + 1, a.account, a.names, 0.15 / n + 0.85 * (coalesce(r.received, 0) + s.unspent / n)
    FROM (SELECT step, account, sum(if(names = 0, score, 0)) OVER () AS unspent FROM steps) s
    JOIN accounts a USING (account)
    LEFT JOIN (SELECT dst, sum(score / names) AS received
               FROM steps JOIN naming_links ON src = account GROUP BY dst) r ON r.dst = a.account
    WHERE s.step < 20
)
SELECT account, named_by, score FROM steps JOIN accounts USING (account) WHERE step = 20
