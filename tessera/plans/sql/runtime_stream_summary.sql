SELECT dataset, n, k, count(*) AS runs, avg(runtime) / 6e10 AS minutes
FROM run_log GROUP BY dataset, n, k
