WITH
${recent_latencies},
spanned AS (
    SELECT ms, min(ms) OVER () AS lo, max(ms) OVER () AS hi FROM recent WHERE ms IS NOT NULL
),
bins AS (SELECT lo, hi, unnest(range(20))::INT AS bin FROM (SELECT DISTINCT lo, hi FROM spanned))
SELECT bin, (lo + bin * (hi - lo) / 20) / 1000 AS lower_s,
    (lo + (bin + 1) * (hi - lo) / 20) / 1000 AS upper_s, count(ms) AS alerts
FROM bins LEFT JOIN (
    SELECT ms, least(20 * (ms - lo) // greatest(hi - lo, 1), 19) AS own_bin FROM spanned
) ON own_bin = bin
GROUP BY bin, lo, hi
