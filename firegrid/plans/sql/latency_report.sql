WITH
${recent_latencies}
SELECT count(*) AS evaluated, count(ms) AS measured, avg(ms) / 1000 AS avg_latency_s,
    min(ms) / 1000 AS min_latency_s, max(ms) / 1000 AS max_latency_s, avg(ms) < 30000
        AS meets_target
FROM recent
