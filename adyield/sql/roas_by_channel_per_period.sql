-- The channel report for every named period.
SELECT preset_id, platform, total_spend, total_revenue, total_conversions, CASE WHEN s_u = 0 THEN NULL ELSE CAST(CAST((2 * r_u * 10000 + s_u) // (2 * s_u) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(18,4)) END AS roas, CASE WHEN c_u = 0 THEN NULL ELSE CAST(CAST((2 * s_u * 100 + c_u) // (2 * c_u) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) END AS cpa
FROM (SELECT p.preset_id, f.platform, CAST(SUM(f.ad_spend) AS DECIMAL(22,2)) AS total_spend, CAST(SUM(f.revenue) AS DECIMAL(24,2)) AS total_revenue, CAST(SUM(f.ad_spend) * 100 AS HUGEINT) AS s_u, CAST(SUM(f.revenue) * 100 AS HUGEINT) AS r_u, CAST(SUM(f.conversions) AS BIGINT) AS total_conversions, CAST(SUM(f.conversions) AS HUGEINT) * 100 AS c_u
      FROM ad_facts f JOIN period_presets p ON f.event_date BETWEEN p.start_date AND p.end_date GROUP BY 1, 2)
