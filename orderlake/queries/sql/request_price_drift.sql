WITH baseline AS (
    SELECT len([1 FOR cut IN [50, 100, 200, 500, 1000] IF avg_price >= cut]) AS bin_no
    FROM {{source_gold}}
), weeks AS (
    SELECT date_trunc('week', received_at)::DATE AS week_start,
           list(len([1 FOR cut IN [50, 100, 200, 500, 1000] IF avg_price >= cut])) AS bin_nos
    FROM {{requested_prices}} GROUP BY week_start
), shares AS (
    SELECT week_start, len(bin_nos) AS scored_rows,
           (len([1 FOR found IN bin_nos IF found = wanted]) + 1) / (len(bin_nos) + 6) AS observed,
           (SELECT count(*) + 1 FROM baseline WHERE bin_no = wanted)
               / (SELECT count(*) + 6 FROM baseline) AS expected
    FROM (SELECT *, unnest(range(6)) AS wanted FROM weeks)
)
SELECT week_start, scored_rows, sum((observed - expected) * ln(observed / expected)) AS psi,
       psi > 0.2 AS drifted
FROM shares
GROUP BY week_start, scored_rows
