-- Display labels for the channel report.
WITH c AS (SELECT platform, total_spend, total_revenue, total_conversions, CASE WHEN s_u = 0 THEN NULL ELSE CAST(CAST((2 * r_u * 10000 + s_u) // (2 * s_u) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(18,4)) END AS roas, CASE WHEN c_u = 0 THEN NULL ELSE CAST(CAST((2 * s_u * 100 + c_u) // (2 * c_u) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) END AS cpa
FROM (SELECT platform, CAST(SUM(ad_spend) AS DECIMAL(22,2)) AS total_spend, CAST(SUM(revenue) AS DECIMAL(24,2)) AS total_revenue, CAST(SUM(ad_spend) * 100 AS HUGEINT) AS s_u, CAST(SUM(revenue) * 100 AS HUGEINT) AS r_u, CAST(SUM(conversions) AS BIGINT) AS total_conversions, CAST(SUM(conversions) AS HUGEINT) * 100 AS c_u FROM ad_facts WHERE event_date BETWEEN DATE '1970-01-01' AND DATE '2100-01-01' GROUP BY platform)
)
SELECT platform, CASE WHEN total_spend IS NULL THEN '—' WHEN total_spend >= 1000000 THEN '$' || CAST(((2 * CAST(total_spend * 100 AS HUGEINT) + 10000000) // (2 * 10000000)) // 10 AS VARCHAR) || '.' || CAST(((2 * CAST(total_spend * 100 AS HUGEINT) + 10000000) // (2 * 10000000)) % 10 AS VARCHAR) || 'M' WHEN total_spend >= 1000 THEN '$' || CAST(((2 * CAST(total_spend * 100 AS HUGEINT) + 10000) // (2 * 10000)) // 10 AS VARCHAR) || '.' || CAST(((2 * CAST(total_spend * 100 AS HUGEINT) + 10000) // (2 * 10000)) % 10 AS VARCHAR) || 'K' ELSE '$' || CAST(((2 * CAST(total_spend * 100 AS HUGEINT) + 100) // (2 * 100)) AS VARCHAR) END AS spend_label, CASE WHEN total_revenue IS NULL THEN '—' WHEN total_revenue >= 1000000 THEN '$' || CAST(((2 * CAST(total_revenue * 100 AS HUGEINT) + 10000000) // (2 * 10000000)) // 10 AS VARCHAR) || '.' || CAST(((2 * CAST(total_revenue * 100 AS HUGEINT) + 10000000) // (2 * 10000000)) % 10 AS VARCHAR) || 'M' WHEN total_revenue >= 1000 THEN '$' || CAST(((2 * CAST(total_revenue * 100 AS HUGEINT) + 10000) // (2 * 10000)) // 10 AS VARCHAR) || '.' || CAST(((2 * CAST(total_revenue * 100 AS HUGEINT) + 10000) // (2 * 10000)) % 10 AS VARCHAR) || 'K' ELSE '$' || CAST(((2 * CAST(total_revenue * 100 AS HUGEINT) + 100) // (2 * 100)) AS VARCHAR) END AS revenue_label,
       CASE WHEN roas IS NULL THEN '—' ELSE CAST(((2 * CAST(roas * 10000 AS HUGEINT) + 100) // (2 * 100)) // 100 AS VARCHAR) || '.' || lpad(CAST(((2 * CAST(roas * 10000 AS HUGEINT) + 100) // (2 * 100)) % 100 AS VARCHAR), 2, '0') || 'x' END AS roas_label, CASE WHEN cpa IS NULL THEN '—' ELSE '$' || format('{:,}', CAST(((2 * CAST(cpa * 100 AS HUGEINT) + 100) // (2 * 100)) AS BIGINT)) END AS cpa_label FROM c
