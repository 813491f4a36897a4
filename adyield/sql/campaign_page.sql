-- The first page of ten rows of the flagged campaign table, with the page count.
WITH seg AS (SELECT platform, campaign_type, industry, country, total_spend, total_revenue, total_conversions, CASE WHEN s_u = 0 THEN NULL ELSE CAST(CAST((2 * r_u * 10000 + s_u) // (2 * s_u) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(18,4)) END AS roas, CASE WHEN c_u = 0 THEN NULL ELSE CAST(CAST((2 * s_u * 100 + c_u) // (2 * c_u) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) END AS cpa FROM (SELECT platform, campaign_type, industry, country, CAST(SUM(ad_spend) AS DECIMAL(22,2)) AS total_spend, CAST(SUM(revenue) AS DECIMAL(24,2)) AS total_revenue, CAST(SUM(ad_spend) * 100 AS HUGEINT) AS s_u, CAST(SUM(revenue) * 100 AS HUGEINT) AS r_u, CAST(SUM(conversions) AS BIGINT) AS total_conversions, CAST(SUM(conversions) AS HUGEINT) * 100 AS c_u FROM ad_facts WHERE event_date BETWEEN DATE '1970-01-01' AND DATE '2100-01-01' GROUP BY platform, campaign_type, industry, country)), thr AS (SELECT COUNT(*) AS segments, CAST(CAST(quantile_cont(CAST(CAST(total_spend * 100 AS BIGINT) AS DOUBLE), 0.5) AS DECIMAL(38,2)) * 0.01 AS DECIMAL(24,6)) AS median_spend, CAST(CAST(quantile_cont(CAST(CAST(roas * 10000 AS BIGINT) AS DOUBLE), 0.5) AS DECIMAL(38,2)) * 0.0001 AS DECIMAL(24,6)) AS median_roas, CAST(CAST(quantile_cont(CAST(CAST(roas * 10000 AS BIGINT) AS DOUBLE), 0.25) AS DECIMAL(38,2)) * 0.0001 AS DECIMAL(24,6)) AS p25_roas FROM seg), fl AS (SELECT seg.*, COALESCE(total_spend >= median_spend AND roas < median_roas, false) AS is_loose,
                  COALESCE(total_spend >= median_spend AND roas < p25_roas, false) AS is_flagged FROM seg, thr),
r AS (SELECT *, ROW_NUMBER() OVER (ORDER BY roas ASC NULLS LAST, platform, campaign_type, industry, country) AS position,
             COUNT(*) OVER () AS n FROM fl)
SELECT platform, campaign_type, industry, country, total_spend, total_revenue, roas, is_flagged, CAST(position AS BIGINT) AS position,
       CAST(greatest(1, ceil(n / 10.0)) AS BIGINT) AS page_count
FROM r WHERE position BETWEEN 1 AND 10
