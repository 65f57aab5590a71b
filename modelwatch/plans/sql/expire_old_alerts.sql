SELECT raised_at::DATE AS raised_on, count(*) FILTER (NOT expired) AS kept, count(*) FILTER (expired) AS removed
FROM (SELECT raised_at, raised_at < max(raised_at) OVER () - INTERVAL 30 DAYS AS expired FROM alerts)
GROUP BY ALL
