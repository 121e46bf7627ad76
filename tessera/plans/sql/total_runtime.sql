WITH s AS (SELECT avg(runtime) / 6e10 AS minutes FROM run_log GROUP BY dataset, n, k)
SELECT coalesce(sum(minutes), 0.0) AS minutes, count(*) AS configurations FROM s
