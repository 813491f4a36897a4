-- Fact rows whose stored CTR, CPA or ROAS is more than 2% off the counts (exact, no division).
WITH f AS (SELECT id,
  (CASE WHEN CAST(impressions AS DECIMAL(18,0)) = 0 THEN abs(ctr) > 0.02 * 0.000000001 ELSE abs(CAST(clicks AS DECIMAL(18,0)) - ctr * CAST(impressions AS DECIMAL(18,0))) > 0.02 * greatest(abs(CAST(clicks AS DECIMAL(18,0))), 0.000000001 * abs(CAST(impressions AS DECIMAL(18,0)))) END) AS ctr_drift,
  (CASE WHEN CAST(conversions AS DECIMAL(18,0)) = 0 THEN abs(cpa) > 0.02 * 0.000000001 ELSE abs(ad_spend - cpa * CAST(conversions AS DECIMAL(18,0))) > 0.02 * greatest(abs(ad_spend), 0.000000001 * abs(CAST(conversions AS DECIMAL(18,0)))) END) AS cpa_drift,
  (CASE WHEN ad_spend = 0 THEN abs(roas) > 0.02 * 0.000000001 ELSE abs(revenue - roas * ad_spend) > 0.02 * greatest(abs(revenue), 0.000000001 * abs(ad_spend)) END) AS roas_drift FROM ad_facts)
SELECT * FROM f WHERE ctr_drift OR cpa_drift OR roas_drift
