-- Month-to-date spend and revenue per channel against the same days of the previous month.
WITH d AS (SELECT MAX(event_date) AS as_of FROM ad_facts),
w AS (SELECT as_of, CAST(date_trunc('month', as_of) AS DATE) AS s,
             CAST(date_trunc('month', as_of) - INTERVAL 1 MONTH AS DATE) AS ps FROM d),
b AS (SELECT as_of, s, ps, least(CAST(ps + (day(as_of) - 1) * INTERVAL 1 DAY AS DATE), CAST(s - INTERVAL 1 DAY AS DATE)) AS pe FROM w),
g AS (SELECT platform,
        CAST(COALESCE(SUM(ad_spend) FILTER (WHERE event_date BETWEEN s AND as_of), 0) AS DECIMAL(22,2)) AS mtd_spend,
        CAST(COALESCE(SUM(revenue) FILTER (WHERE event_date BETWEEN s AND as_of), 0) AS DECIMAL(24,2)) AS mtd_revenue,
        CAST(COALESCE(SUM(ad_spend) FILTER (WHERE event_date BETWEEN ps AND pe), 0) AS DECIMAL(22,2)) AS prior_spend,
        CAST(COALESCE(SUM(revenue) FILTER (WHERE event_date BETWEEN ps AND pe), 0) AS DECIMAL(24,2)) AS prior_revenue
      FROM ad_facts, b WHERE event_date BETWEEN s AND as_of OR event_date BETWEEN ps AND pe GROUP BY platform)
SELECT *, CASE WHEN prior_spend = 0 THEN NULL ELSE
  CAST(CAST(sign(mtd_spend - prior_spend) * ((2 * abs(CAST((mtd_spend - prior_spend) * 10000 AS HUGEINT)) * 100 + CAST(prior_spend * 100 AS HUGEINT))
       // (2 * CAST(prior_spend * 100 AS HUGEINT))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) END AS spend_change_pct
FROM g
