-- Every segment of the strict cut with the best of all segments of its market that earn more.
WITH sums AS (
  SELECT platform, campaign_type, industry, country, SUM(ad_spend) AS spend, SUM(revenue) AS revenue FROM ad_facts GROUP BY ALL
), seg AS (
  SELECT *, CASE WHEN spend > 0 THEN CAST((CAST(revenue * 100 AS HUGEINT) * 20000 + CAST(spend * 100 AS HUGEINT)) // (2 * CAST(spend * 100 AS HUGEINT)) AS BIGINT) END AS roas
  FROM sums
), thr AS (
  SELECT quantile_cont(CAST(spend AS DOUBLE), 0.5) AS median_spend, quantile_cont(CAST(roas AS DOUBLE), 0.25) AS p25_roas FROM seg
), pairs AS (
  SELECT a.*, b.platform AS target_platform, b.campaign_type AS target_campaign_type, b.roas AS target_roas,
         row_number() OVER (PARTITION BY a.platform, a.campaign_type, a.industry, a.country ORDER BY b.roas DESC NULLS LAST, b.platform, b.campaign_type) AS place
  FROM seg a CROSS JOIN thr
  LEFT JOIN seg b ON a.industry = b.industry AND a.country = b.country AND b.roas > a.roas AND b.spend >= thr.median_spend
  WHERE a.spend >= thr.median_spend AND a.roas < thr.p25_roas
)
SELECT platform, campaign_type, industry, country, CAST(spend AS DECIMAL(22,2)) AS total_spend, CAST(roas * 0.0001 AS DECIMAL(18,4)) AS roas,
       target_platform, target_campaign_type, CAST(target_roas * 0.0001 AS DECIMAL(18,4)) AS target_roas,
       CAST((CAST(spend * 100 AS HUGEINT) * (target_roas - roas) + 5000) // 10000 * 0.01 AS DECIMAL(24,2)) AS revenue_gain
FROM pairs WHERE place = 1
