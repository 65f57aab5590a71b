WITH recent AS (
    FROM readings QUALIFY row_number() OVER (PARTITION BY model_id, metric ORDER BY logged_at DESC, snapshot_id DESC) <= 10
),
listed AS (
    SELECT model_id, metric, list(reading ORDER BY logged_at, snapshot_id) AS readings,
           min(logged_at) AS first_at, max(logged_at) AS last_at
    FROM recent GROUP BY ALL
)
SELECT *, CASE WHEN len(readings) > 1 THEN readings[-1] - readings[1] END AS delta,
       CASE WHEN len(readings) = 1 THEN 'insufficient' WHEN readings[-1] > readings[1] THEN 'increasing' ELSE 'decreasing' END AS trend
FROM listed
