-- What each segment adds to its channel's week-over-week change of ROAS, over one common divisor.
WITH seg AS (SELECT platform, CAST(date_trunc('week', event_date) AS DATE) AS week_start, campaign_type, industry, country, SUM(ad_spend) AS spend, SUM(revenue) AS revenue
             FROM ad_facts WHERE event_date BETWEEN DATE '1970-01-01' AND DATE '2100-01-01' GROUP BY ALL),
ch AS (SELECT platform, week_start, CAST(SUM(spend) * 100 AS HUGEINT) AS s, CAST(SUM(revenue) * 100 AS HUGEINT) AS v FROM seg GROUP BY ALL),
wk AS (SELECT platform, week_start, s, LAG(week_start) OVER w AS prior_week, LAG(s) OVER w AS p, LAG(v) OVER w AS v FROM ch WINDOW w AS (PARTITION BY platform ORDER BY week_start)),
part AS (SELECT wk.platform, wk.week_start, campaign_type, industry, country, s, p, v,
                SUM(CASE WHEN seg.week_start = wk.week_start THEN spend ELSE 0 END) AS spend, SUM(CASE WHEN seg.week_start = wk.week_start THEN revenue ELSE 0 END) AS revenue,
                SUM(CASE WHEN seg.week_start = wk.prior_week THEN spend ELSE 0 END) AS prior_spend, SUM(CASE WHEN seg.week_start = wk.prior_week THEN revenue ELSE 0 END) AS prior_revenue
         FROM wk JOIN seg ON seg.platform = wk.platform AND (seg.week_start = wk.week_start OR seg.week_start = wk.prior_week)
         WHERE s > 0 AND p > 0 GROUP BY ALL),
exact AS (SELECT *, 1000000 * ((CAST(revenue * 100 AS HUGEINT) * p - v * CAST(spend * 100 AS HUGEINT)) * p
                               - (CAST(prior_revenue * 100 AS HUGEINT) * p - v * CAST(prior_spend * 100 AS HUGEINT)) * s) AS n, s * p * p AS d FROM part)
SELECT platform, week_start, campaign_type, industry, country, spend, revenue, prior_spend, prior_revenue,
       CAST(CAST(sign(n) * ((2 * abs(n) + d) // (2 * d)) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(24,6)) AS roas_contribution
FROM exact
