-- Segments numbered worst ROAS first, null last, ties by key.
WITH seg AS (SELECT platform, campaign_type, industry, country, total_spend, total_revenue, total_conversions, CASE WHEN s_u = 0 THEN NULL ELSE CAST(CAST((2 * r_u * 10000 + s_u) // (2 * s_u) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(18,4)) END AS roas, CASE WHEN c_u = 0 THEN NULL ELSE CAST(CAST((2 * s_u * 100 + c_u) // (2 * c_u) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) END AS cpa FROM (SELECT platform, campaign_type, industry, country, CAST(SUM(ad_spend) AS DECIMAL(22,2)) AS total_spend, CAST(SUM(revenue) AS DECIMAL(24,2)) AS total_revenue, CAST(SUM(ad_spend) * 100 AS HUGEINT) AS s_u, CAST(SUM(revenue) * 100 AS HUGEINT) AS r_u, CAST(SUM(conversions) AS BIGINT) AS total_conversions, CAST(SUM(conversions) AS HUGEINT) * 100 AS c_u FROM ad_facts WHERE event_date BETWEEN DATE '1970-01-01' AND DATE '2100-01-01' GROUP BY platform, campaign_type, industry, country))
SELECT *, CAST(ROW_NUMBER() OVER (ORDER BY roas ASC NULLS LAST, platform, campaign_type, industry, country) AS BIGINT) AS position FROM seg
