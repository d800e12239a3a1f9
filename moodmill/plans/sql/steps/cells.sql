-- From `terms` and `widths`: the `cells` of every distinct text's unit vector at each width.
${hashes},
counts AS (
    SELECT text, bits, (code % (1 << bits))::INTEGER AS feature, count(*) AS n
    FROM (
        SELECT text, code, unnest((SELECT list(DISTINCT bits) FROM widths)) AS bits
        FROM terms JOIN hashes USING (term)
    )
    GROUP BY ALL
),
cells AS (SELECT *, n / sqrt(sum(n * n) OVER (PARTITION BY text, bits)) AS value FROM counts)
