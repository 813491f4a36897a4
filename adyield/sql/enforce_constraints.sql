-- Clean lines typed to the fact schema, every upload with an overflow dropped whole.
WITH typed AS (SELECT file_id, CASE WHEN regexp_full_match(regexp_replace(date_text, '^[\p{Z}\t\n\x0b\x0c\r\x1c-\x1f\x85]+|[\p{Z}\t\n\x0b\x0c\r\x1c-\x1f\x85]+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(regexp_replace(date_text, '^[\p{Z}\t\n\x0b\x0c\r\x1c-\x1f\x85]+|[\p{Z}\t\n\x0b\x0c\r\x1c-\x1f\x85]+$', '', 'g'), '%Y-%m-%d') AS DATE) END AS event_date, regexp_replace(platform, '^[\p{Z}\t\n\x0b\x0c\r\x1c-\x1f\x85]+|[\p{Z}\t\n\x0b\x0c\r\x1c-\x1f\x85]+$', '', 'g') AS platform, regexp_replace(campaign_type, '^[\p{Z}\t\n\x0b\x0c\r\x1c-\x1f\x85]+|[\p{Z}\t\n\x0b\x0c\r\x1c-\x1f\x85]+$', '', 'g') AS campaign_type, regexp_replace(industry, '^[\p{Z}\t\n\x0b\x0c\r\x1c-\x1f\x85]+|[\p{Z}\t\n\x0b\x0c\r\x1c-\x1f\x85]+$', '', 'g') AS industry, regexp_replace(country, '^[\p{Z}\t\n\x0b\x0c\r\x1c-\x1f\x85]+|[\p{Z}\t\n\x0b\x0c\r\x1c-\x1f\x85]+$', '', 'g') AS country, CASE WHEN isfinite(CASE WHEN regexp_matches(impressions, '(?i)^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity)$') THEN CASE WHEN regexp_matches(impressions, '(?i)^[+-]?nan$') THEN CAST('NaN' AS DOUBLE) ELSE TRY_CAST(impressions AS DOUBLE) END END) THEN TRY_CAST(trunc(CASE WHEN regexp_matches(impressions, '(?i)^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity)$') THEN CASE WHEN regexp_matches(impressions, '(?i)^[+-]?nan$') THEN CAST('NaN' AS DOUBLE) ELSE TRY_CAST(impressions AS DOUBLE) END END) AS BIGINT) END AS impressions, CASE WHEN isfinite(CASE WHEN regexp_matches(clicks, '(?i)^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity)$') THEN CASE WHEN regexp_matches(clicks, '(?i)^[+-]?nan$') THEN CAST('NaN' AS DOUBLE) ELSE TRY_CAST(clicks AS DOUBLE) END END) THEN TRY_CAST(trunc(CASE WHEN regexp_matches(clicks, '(?i)^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity)$') THEN CASE WHEN regexp_matches(clicks, '(?i)^[+-]?nan$') THEN CAST('NaN' AS DOUBLE) ELSE TRY_CAST(clicks AS DOUBLE) END END) AS BIGINT) END AS clicks, CASE WHEN regexp_matches(ctr, '(?i)^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity)$') THEN CASE WHEN regexp_matches(ctr, '(?i)^[+-]?nan$') THEN CAST('NaN' AS DOUBLE) ELSE TRY_CAST(ctr AS DOUBLE) END END AS ctr, CASE WHEN regexp_matches(cpc, '(?i)^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity)$') THEN CASE WHEN regexp_matches(cpc, '(?i)^[+-]?nan$') THEN CAST('NaN' AS DOUBLE) ELSE TRY_CAST(cpc AS DOUBLE) END END AS cpc, CASE WHEN regexp_matches(ad_spend, '(?i)^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity)$') THEN CASE WHEN regexp_matches(ad_spend, '(?i)^[+-]?nan$') THEN CAST('NaN' AS DOUBLE) ELSE TRY_CAST(ad_spend AS DOUBLE) END END AS ad_spend, CASE WHEN isfinite(CASE WHEN regexp_matches(conversions, '(?i)^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity)$') THEN CASE WHEN regexp_matches(conversions, '(?i)^[+-]?nan$') THEN CAST('NaN' AS DOUBLE) ELSE TRY_CAST(conversions AS DOUBLE) END END) THEN TRY_CAST(trunc(CASE WHEN regexp_matches(conversions, '(?i)^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity)$') THEN CASE WHEN regexp_matches(conversions, '(?i)^[+-]?nan$') THEN CAST('NaN' AS DOUBLE) ELSE TRY_CAST(conversions AS DOUBLE) END END) AS BIGINT) END AS conversions, CASE WHEN regexp_matches(cpa, '(?i)^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity)$') THEN CASE WHEN regexp_matches(cpa, '(?i)^[+-]?nan$') THEN CAST('NaN' AS DOUBLE) ELSE TRY_CAST(cpa AS DOUBLE) END END AS cpa, CASE WHEN regexp_matches(revenue, '(?i)^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity)$') THEN CASE WHEN regexp_matches(revenue, '(?i)^[+-]?nan$') THEN CAST('NaN' AS DOUBLE) ELSE TRY_CAST(revenue AS DOUBLE) END END AS revenue, CASE WHEN regexp_matches(roas, '(?i)^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity)$') THEN CASE WHEN regexp_matches(roas, '(?i)^[+-]?nan$') THEN CAST('NaN' AS DOUBLE) ELSE TRY_CAST(roas AS DOUBLE) END END AS roas FROM ad_rows_raw),
ok AS (SELECT * FROM typed WHERE event_date IS NOT NULL AND platform IS NOT NULL AND platform <> '' AND campaign_type IS NOT NULL AND campaign_type <> '' AND industry IS NOT NULL AND industry <> '' AND country IS NOT NULL AND country <> '' AND impressions IS NOT NULL AND clicks IS NOT NULL AND conversions IS NOT NULL AND COALESCE(isfinite(ctr), false) AND COALESCE(isfinite(cpc), false) AND COALESCE(isfinite(ad_spend), false) AND COALESCE(isfinite(cpa), false) AND COALESCE(isfinite(revenue), false) AND COALESCE(isfinite(roas), false) AND impressions >= 0 AND clicks >= 0 AND conversions >= 0 AND ctr >= 0 AND cpc >= 0 AND ad_spend >= 0 AND cpa >= 0 AND revenue >= 0 AND roas >= 0),
bad AS (SELECT DISTINCT file_id FROM ok WHERE impressions > 2147483647 OR clicks > 2147483647 OR conversions > 2147483647 OR round(ctr, 4) >= 100 OR round(cpc, 2) >= 1000000 OR round(ad_spend, 2) >= 10000000000 OR round(cpa, 2) >= 100000000 OR round(revenue, 2) >= 1000000000000 OR round(roas, 4) >= 1000000)
SELECT file_id, event_date, platform, campaign_type, industry, country,
  CAST(impressions AS INTEGER) AS impressions, CAST(clicks AS INTEGER) AS clicks,
  CAST(round(ctr, 4) AS DECIMAL(6,4)) AS ctr, CAST(round(cpc, 2) AS DECIMAL(8,2)) AS cpc, CAST(round(ad_spend, 2) AS DECIMAL(12,2)) AS ad_spend,
  CAST(conversions AS INTEGER) AS conversions,
  CAST(round(cpa, 2) AS DECIMAL(10,2)) AS cpa, CAST(round(revenue, 2) AS DECIMAL(14,2)) AS revenue, CAST(round(roas, 4) AS DECIMAL(10,4)) AS roas
FROM ok WHERE file_id NOT IN (SELECT file_id FROM bad)
