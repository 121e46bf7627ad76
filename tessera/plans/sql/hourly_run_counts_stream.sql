SELECT date_trunc('hour', finished_at AT TIME ZONE 'UTC') AS window_start, count(*) AS runs, sum(runtime) AS runtime_ns
FROM run_log GROUP BY 1
