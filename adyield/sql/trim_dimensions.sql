-- Raw lines with white space stripped around the date and the dimensions.
SELECT file_id, regexp_replace(date_text, '^[\p{Z}\t\n\x0b\x0c\r\x1c-\x1f\x85]+|[\p{Z}\t\n\x0b\x0c\r\x1c-\x1f\x85]+$', '', 'g') AS date_text, regexp_replace(platform, '^[\p{Z}\t\n\x0b\x0c\r\x1c-\x1f\x85]+|[\p{Z}\t\n\x0b\x0c\r\x1c-\x1f\x85]+$', '', 'g') AS platform, regexp_replace(campaign_type, '^[\p{Z}\t\n\x0b\x0c\r\x1c-\x1f\x85]+|[\p{Z}\t\n\x0b\x0c\r\x1c-\x1f\x85]+$', '', 'g') AS campaign_type, regexp_replace(industry, '^[\p{Z}\t\n\x0b\x0c\r\x1c-\x1f\x85]+|[\p{Z}\t\n\x0b\x0c\r\x1c-\x1f\x85]+$', '', 'g') AS industry, regexp_replace(country, '^[\p{Z}\t\n\x0b\x0c\r\x1c-\x1f\x85]+|[\p{Z}\t\n\x0b\x0c\r\x1c-\x1f\x85]+$', '', 'g') AS country, impressions, clicks, ctr, cpc, ad_spend, conversions, cpa, revenue, roas FROM ad_rows_raw
