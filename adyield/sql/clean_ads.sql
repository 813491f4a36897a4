-- Typed kept lines of readable uploads with the drift flag.
WITH files AS (SELECT file_id, any_value(object_key) AS object_key, any_value(uploaded_at) AS uploaded_at, any_value(header) AS header
          FROM landing_files GROUP BY file_id),
st AS (SELECT file_id, object_key, uploaded_at,
         starts_with(object_key, 'raw/') AND ends_with(object_key, '.csv') AS is_csv,
         list_sort(list_filter(['date','platform','campaign_type','industry','country','impressions','clicks','CTR','CPC','ad_spend','conversions','CPA','revenue','ROAS'], lambda x: NOT list_contains(COALESCE(header, []), x))) AS missing
       FROM files),
readable AS (SELECT file_id FROM st WHERE is_csv AND len(missing) = 0), typed AS (SELECT file_id, CASE WHEN regexp_full_match(regexp_replace(date_text, '^[\p{Z}\t\n\x0b\x0c\r\x1c-\x1f\x85]+|[\p{Z}\t\n\x0b\x0c\r\x1c-\x1f\x85]+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(regexp_replace(date_text, '^[\p{Z}\t\n\x0b\x0c\r\x1c-\x1f\x85]+|[\p{Z}\t\n\x0b\x0c\r\x1c-\x1f\x85]+$', '', 'g'), '%Y-%m-%d') AS DATE) END AS event_date, regexp_replace(platform, '^[\p{Z}\t\n\x0b\x0c\r\x1c-\x1f\x85]+|[\p{Z}\t\n\x0b\x0c\r\x1c-\x1f\x85]+$', '', 'g') AS platform, regexp_replace(campaign_type, '^[\p{Z}\t\n\x0b\x0c\r\x1c-\x1f\x85]+|[\p{Z}\t\n\x0b\x0c\r\x1c-\x1f\x85]+$', '', 'g') AS campaign_type, regexp_replace(industry, '^[\p{Z}\t\n\x0b\x0c\r\x1c-\x1f\x85]+|[\p{Z}\t\n\x0b\x0c\r\x1c-\x1f\x85]+$', '', 'g') AS industry, regexp_replace(country, '^[\p{Z}\t\n\x0b\x0c\r\x1c-\x1f\x85]+|[\p{Z}\t\n\x0b\x0c\r\x1c-\x1f\x85]+$', '', 'g') AS country, CASE WHEN isfinite(CASE WHEN regexp_matches(impressions, '(?i)^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity)$') THEN CASE WHEN regexp_matches(impressions, '(?i)^[+-]?nan$') THEN CAST('NaN' AS DOUBLE) ELSE TRY_CAST(impressions AS DOUBLE) END END) THEN TRY_CAST(trunc(CASE WHEN regexp_matches(impressions, '(?i)^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity)$') THEN CASE WHEN regexp_matches(impressions, '(?i)^[+-]?nan$') THEN CAST('NaN' AS DOUBLE) ELSE TRY_CAST(impressions AS DOUBLE) END END) AS BIGINT) END AS impressions, CASE WHEN isfinite(CASE WHEN regexp_matches(clicks, '(?i)^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity)$') THEN CASE WHEN regexp_matches(clicks, '(?i)^[+-]?nan$') THEN CAST('NaN' AS DOUBLE) ELSE TRY_CAST(clicks AS DOUBLE) END END) THEN TRY_CAST(trunc(CASE WHEN regexp_matches(clicks, '(?i)^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity)$') THEN CASE WHEN regexp_matches(clicks, '(?i)^[+-]?nan$') THEN CAST('NaN' AS DOUBLE) ELSE TRY_CAST(clicks AS DOUBLE) END END) AS BIGINT) END AS clicks, CASE WHEN regexp_matches(ctr, '(?i)^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity)$') THEN CASE WHEN regexp_matches(ctr, '(?i)^[+-]?nan$') THEN CAST('NaN' AS DOUBLE) ELSE TRY_CAST(ctr AS DOUBLE) END END AS ctr, CASE WHEN regexp_matches(cpc, '(?i)^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity)$') THEN CASE WHEN regexp_matches(cpc, '(?i)^[+-]?nan$') THEN CAST('NaN' AS DOUBLE) ELSE TRY_CAST(cpc AS DOUBLE) END END AS cpc, CASE WHEN regexp_matches(ad_spend, '(?i)^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity)$') THEN CASE WHEN regexp_matches(ad_spend, '(?i)^[+-]?nan$') THEN CAST('NaN' AS DOUBLE) ELSE TRY_CAST(ad_spend AS DOUBLE) END END AS ad_spend, CASE WHEN isfinite(CASE WHEN regexp_matches(conversions, '(?i)^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity)$') THEN CASE WHEN regexp_matches(conversions, '(?i)^[+-]?nan$') THEN CAST('NaN' AS DOUBLE) ELSE TRY_CAST(conversions AS DOUBLE) END END) THEN TRY_CAST(trunc(CASE WHEN regexp_matches(conversions, '(?i)^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity)$') THEN CASE WHEN regexp_matches(conversions, '(?i)^[+-]?nan$') THEN CAST('NaN' AS DOUBLE) ELSE TRY_CAST(conversions AS DOUBLE) END END) AS BIGINT) END AS conversions, CASE WHEN regexp_matches(cpa, '(?i)^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity)$') THEN CASE WHEN regexp_matches(cpa, '(?i)^[+-]?nan$') THEN CAST('NaN' AS DOUBLE) ELSE TRY_CAST(cpa AS DOUBLE) END END AS cpa, CASE WHEN regexp_matches(revenue, '(?i)^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity)$') THEN CASE WHEN regexp_matches(revenue, '(?i)^[+-]?nan$') THEN CAST('NaN' AS DOUBLE) ELSE TRY_CAST(revenue AS DOUBLE) END END AS revenue, CASE WHEN regexp_matches(roas, '(?i)^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity)$') THEN CASE WHEN regexp_matches(roas, '(?i)^[+-]?nan$') THEN CAST('NaN' AS DOUBLE) ELSE TRY_CAST(roas AS DOUBLE) END END AS roas,
                 l.date_text AS raw_date_text, l.platform AS raw_platform, l.campaign_type AS raw_campaign_type, l.industry AS raw_industry, l.country AS raw_country, l.impressions AS raw_impressions, l.clicks AS raw_clicks, l.ctr AS raw_ctr, l.cpc AS raw_cpc, l.ad_spend AS raw_ad_spend, l.conversions AS raw_conversions, l.cpa AS raw_cpa, l.revenue AS raw_revenue, l.roas AS raw_roas
          FROM ad_rows_raw l WHERE l.file_id IN (SELECT file_id FROM readable)),
cl AS (SELECT *, CASE WHEN NOT (event_date IS NOT NULL AND platform IS NOT NULL AND platform <> '' AND campaign_type IS NOT NULL AND campaign_type <> '' AND industry IS NOT NULL AND industry <> '' AND country IS NOT NULL AND country <> '' AND impressions IS NOT NULL AND clicks IS NOT NULL AND conversions IS NOT NULL AND COALESCE(isfinite(ctr), false) AND COALESCE(isfinite(cpc), false) AND COALESCE(isfinite(ad_spend), false) AND COALESCE(isfinite(cpa), false) AND COALESCE(isfinite(revenue), false) AND COALESCE(isfinite(roas), false)) THEN 'incomplete' WHEN NOT (impressions >= 0 AND clicks >= 0 AND conversions >= 0 AND ctr >= 0 AND cpc >= 0 AND ad_spend >= 0 AND cpa >= 0 AND revenue >= 0 AND roas >= 0) THEN 'negative' END AS reject_reason FROM typed),
cls AS (SELECT *, CASE WHEN reject_reason IS NULL THEN (abs((CASE WHEN impressions = 0 THEN 0.0 ELSE CAST(clicks AS DOUBLE) / impressions END) - ctr) > 0.02 * greatest(abs(CASE WHEN impressions = 0 THEN 0.0 ELSE CAST(clicks AS DOUBLE) / impressions END), 1e-9) OR abs((CASE WHEN conversions = 0 THEN 0.0 ELSE CAST(ad_spend AS DOUBLE) / conversions END) - cpa) > 0.02 * greatest(abs(CASE WHEN conversions = 0 THEN 0.0 ELSE CAST(ad_spend AS DOUBLE) / conversions END), 1e-9) OR abs((CASE WHEN ad_spend = 0 THEN 0.0 ELSE CAST(revenue AS DOUBLE) / ad_spend END) - roas) > 0.02 * greatest(abs(CASE WHEN ad_spend = 0 THEN 0.0 ELSE CAST(revenue AS DOUBLE) / ad_spend END), 1e-9)) END AS drift_flag FROM cl)
SELECT file_id, event_date, platform, campaign_type, industry, country, impressions, clicks, ctr, cpc, ad_spend, conversions, cpa, revenue, roas, drift_flag
FROM cls WHERE reject_reason IS NULL
