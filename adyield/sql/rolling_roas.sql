-- Trailing seven-calendar-day blended ROAS per channel and day.
WITH d AS (SELECT platform, event_date, CAST(SUM(ad_spend) AS DECIMAL(22,2)) AS total_spend, CAST(SUM(revenue) AS DECIMAL(24,2)) AS total_revenue, CAST(SUM(ad_spend) * 100 AS HUGEINT) AS s_u, CAST(SUM(revenue) * 100 AS HUGEINT) AS r_u, CAST(SUM(conversions) AS BIGINT) AS total_conversions, CAST(SUM(conversions) AS HUGEINT) * 100 AS c_u FROM ad_facts WHERE event_date BETWEEN DATE '1970-01-01' AND DATE '2100-01-01' GROUP BY platform, event_date),
w AS (SELECT *, SUM(s_u) OVER win AS ws, SUM(r_u) OVER win AS wr FROM d
      WINDOW win AS (PARTITION BY platform ORDER BY event_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW))
SELECT platform, event_date, total_spend AS daily_spend, total_revenue AS daily_revenue, CASE WHEN CAST(ws AS HUGEINT) = 0 THEN NULL ELSE CAST(CAST((2 * CAST(wr AS HUGEINT) * 10000 + CAST(ws AS HUGEINT)) // (2 * CAST(ws AS HUGEINT)) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(18,4)) END AS rolling_7d_roas FROM w
