-- Late rows and exact quantiles of their lag, per observed month.
WITH months AS (
    SELECT date_trunc('month', obs_date)::DATE AS month_start, count(*) AS row_count,
           count(*) FILTER (lag_days > 1) AS late_rows,
           list(lag_days ORDER BY lag_days) FILTER (lag_days > 1) AS lags
    FROM (SELECT obs_date, (loaded_at::DATE - obs_date)::INT AS lag_days FROM delinquency_history)
    WHERE lag_days IS NOT NULL
    GROUP BY ALL
)
SELECT month_start, row_count, late_rows, lags[(late_rows + 1) // 2] AS median_lag,
       lags[(95 * late_rows + 99) // 100] AS p95_lag, lags[late_rows] AS max_lag
FROM months
