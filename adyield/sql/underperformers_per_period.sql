-- Segments and flagged segments and spend of both cuts per named period.
WITH seg AS (SELECT preset_id, platform, campaign_type, industry, country, total_spend, CASE WHEN s_u = 0 THEN NULL ELSE CAST(CAST((2 * r_u * 10000 + s_u) // (2 * s_u) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(18,4)) END AS roas
             FROM (SELECT p.preset_id, f.platform, f.campaign_type, f.industry, f.country, CAST(SUM(f.ad_spend) AS DECIMAL(22,2)) AS total_spend, CAST(SUM(f.revenue) AS DECIMAL(24,2)) AS total_revenue, CAST(SUM(f.ad_spend) * 100 AS HUGEINT) AS s_u, CAST(SUM(f.revenue) * 100 AS HUGEINT) AS r_u, CAST(SUM(f.conversions) AS BIGINT) AS total_conversions, CAST(SUM(f.conversions) AS HUGEINT) * 100 AS c_u
                   FROM ad_facts f JOIN period_presets p ON f.event_date BETWEEN p.start_date AND p.end_date GROUP BY 1, 2, 3, 4, 5)),
thr AS (SELECT preset_id,
       CAST(CAST(quantile_cont(CAST(CAST(total_spend * 100 AS BIGINT) AS DOUBLE), 0.5) AS DECIMAL(38,2)) * 0.01 AS DECIMAL(24,6)) AS median_spend,
       CAST(CAST(quantile_cont(CAST(CAST(roas * 10000 AS BIGINT) AS DOUBLE), 0.5) AS DECIMAL(38,2)) * 0.0001 AS DECIMAL(24,6)) AS median_roas,
       CAST(CAST(quantile_cont(CAST(CAST(roas * 10000 AS BIGINT) AS DOUBLE), 0.25) AS DECIMAL(38,2)) * 0.0001 AS DECIMAL(24,6)) AS p25_roas
       FROM seg GROUP BY preset_id),
per AS (SELECT s.preset_id, COUNT(*) AS segments, SUM(total_spend) AS total_spend,
        COUNT(*) FILTER (WHERE total_spend >= median_spend AND roas < median_roas) AS ln,
        COALESCE(SUM(total_spend) FILTER (WHERE total_spend >= median_spend AND roas < median_roas), 0) AS ls,
        COUNT(*) FILTER (WHERE total_spend >= median_spend AND roas < p25_roas) AS sn,
        COALESCE(SUM(total_spend) FILTER (WHERE total_spend >= median_spend AND roas < p25_roas), 0) AS ss
        FROM seg s JOIN thr t USING (preset_id) GROUP BY s.preset_id)
SELECT p.preset_id, CAST(COALESCE(segments, 0) AS BIGINT) AS segments, CAST(COALESCE(total_spend, 0) AS DECIMAL(22,2)) AS total_spend,
       CAST(COALESCE(ln, 0) AS BIGINT) AS loose_segments, CAST(COALESCE(ls, 0) AS DECIMAL(22,2)) AS loose_spend,
       CAST(COALESCE(sn, 0) AS BIGINT) AS strict_segments, CAST(COALESCE(ss, 0) AS DECIMAL(22,2)) AS strict_spend
FROM period_presets p LEFT JOIN per USING (preset_id)
