WITH s AS (
    SELECT dataset, n, k, count(*) AS runs, avg(runtime) / 6e10 AS minutes FROM run_log GROUP BY dataset, n, k
)
SELECT * FROM s
UNION ALL
SELECT 'TOTAL', NULL, NULL, coalesce(sum(runs), 0), coalesce(sum(minutes), 0.0) FROM s
