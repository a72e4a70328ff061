WITH lagged AS (
    SELECT pay_bill_type, date_trunc('month', created_at)::DATE AS created_month,
           (created_at::DATE - shift_date)::INT AS lag
    FROM entries WHERE created_at IS NOT NULL AND shift_date IS NOT NULL
),
sorted AS (
    SELECT pay_bill_type, created_month, count(*) AS n, list(lag ORDER BY lag) AS lags,
           count(*) FILTER (lag > 14) AS over_14_days
    FROM lagged GROUP BY ALL
)
SELECT pay_bill_type, created_month, n AS entries,
       lags[(50 * n + 99) // 100] AS median_days,
       lags[(95 * n + 99) // 100] AS p95_days,
       lags[(99 * n + 99) // 100] AS p99_days,
       lags[n] AS max_days, over_14_days
FROM sorted
