-- Raw lines parsed to a date, whole counts and doubles.
SELECT file_id, CASE WHEN regexp_full_match(regexp_replace(date_text, '^[\p{Z}\t\n\x0b\x0c\r\x1c-\x1f\x85]+|[\p{Z}\t\n\x0b\x0c\r\x1c-\x1f\x85]+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(regexp_replace(date_text, '^[\p{Z}\t\n\x0b\x0c\r\x1c-\x1f\x85]+|[\p{Z}\t\n\x0b\x0c\r\x1c-\x1f\x85]+$', '', 'g'), '%Y-%m-%d') AS DATE) END AS event_date, regexp_replace(platform, '^[\p{Z}\t\n\x0b\x0c\r\x1c-\x1f\x85]+|[\p{Z}\t\n\x0b\x0c\r\x1c-\x1f\x85]+$', '', 'g') AS platform, regexp_replace(campaign_type, '^[\p{Z}\t\n\x0b\x0c\r\x1c-\x1f\x85]+|[\p{Z}\t\n\x0b\x0c\r\x1c-\x1f\x85]+$', '', 'g') AS campaign_type, regexp_replace(industry, '^[\p{Z}\t\n\x0b\x0c\r\x1c-\x1f\x85]+|[\p{Z}\t\n\x0b\x0c\r\x1c-\x1f\x85]+$', '', 'g') AS industry, regexp_replace(country, '^[\p{Z}\t\n\x0b\x0c\r\x1c-\x1f\x85]+|[\p{Z}\t\n\x0b\x0c\r\x1c-\x1f\x85]+$', '', 'g') AS country, CASE WHEN isfinite(CASE WHEN regexp_matches(impressions, '(?i)^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity)$') THEN CASE WHEN regexp_matches(impressions, '(?i)^[+-]?nan$') THEN CAST('NaN' AS DOUBLE) ELSE TRY_CAST(impressions AS DOUBLE) END END) THEN TRY_CAST(trunc(CASE WHEN regexp_matches(impressions, '(?i)^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity)$') THEN CASE WHEN regexp_matches(impressions, '(?i)^[+-]?nan$') THEN CAST('NaN' AS DOUBLE) ELSE TRY_CAST(impressions AS DOUBLE) END END) AS BIGINT) END AS impressions, CASE WHEN isfinite(CASE WHEN regexp_matches(clicks, '(?i)^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity)$') THEN CASE WHEN regexp_matches(clicks, '(?i)^[+-]?nan$') THEN CAST('NaN' AS DOUBLE) ELSE TRY_CAST(clicks AS DOUBLE) END END) THEN TRY_CAST(trunc(CASE WHEN regexp_matches(clicks, '(?i)^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity)$') THEN CASE WHEN regexp_matches(clicks, '(?i)^[+-]?nan$') THEN CAST('NaN' AS DOUBLE) ELSE TRY_CAST(clicks AS DOUBLE) END END) AS BIGINT) END AS clicks, CASE WHEN regexp_matches(ctr, '(?i)^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity)$') THEN CASE WHEN regexp_matches(ctr, '(?i)^[+-]?nan$') THEN CAST('NaN' AS DOUBLE) ELSE TRY_CAST(ctr AS DOUBLE) END END AS ctr, CASE WHEN regexp_matches(cpc, '(?i)^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity)$') THEN CASE WHEN regexp_matches(cpc, '(?i)^[+-]?nan$') THEN CAST('NaN' AS DOUBLE) ELSE TRY_CAST(cpc AS DOUBLE) END END AS cpc, CASE WHEN regexp_matches(ad_spend, '(?i)^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity)$') THEN CASE WHEN regexp_matches(ad_spend, '(?i)^[+-]?nan$') THEN CAST('NaN' AS DOUBLE) ELSE TRY_CAST(ad_spend AS DOUBLE) END END AS ad_spend, CASE WHEN isfinite(CASE WHEN regexp_matches(conversions, '(?i)^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity)$') THEN CASE WHEN regexp_matches(conversions, '(?i)^[+-]?nan$') THEN CAST('NaN' AS DOUBLE) ELSE TRY_CAST(conversions AS DOUBLE) END END) THEN TRY_CAST(trunc(CASE WHEN regexp_matches(conversions, '(?i)^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity)$') THEN CASE WHEN regexp_matches(conversions, '(?i)^[+-]?nan$') THEN CAST('NaN' AS DOUBLE) ELSE TRY_CAST(conversions AS DOUBLE) END END) AS BIGINT) END AS conversions, CASE WHEN regexp_matches(cpa, '(?i)^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity)$') THEN CASE WHEN regexp_matches(cpa, '(?i)^[+-]?nan$') THEN CAST('NaN' AS DOUBLE) ELSE TRY_CAST(cpa AS DOUBLE) END END AS cpa, CASE WHEN regexp_matches(revenue, '(?i)^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity)$') THEN CASE WHEN regexp_matches(revenue, '(?i)^[+-]?nan$') THEN CAST('NaN' AS DOUBLE) ELSE TRY_CAST(revenue AS DOUBLE) END END AS revenue, CASE WHEN regexp_matches(roas, '(?i)^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity)$') THEN CASE WHEN regexp_matches(roas, '(?i)^[+-]?nan$') THEN CAST('NaN' AS DOUBLE) ELSE TRY_CAST(roas AS DOUBLE) END END AS roas FROM ad_rows_raw
