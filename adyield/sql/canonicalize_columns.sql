-- Missing and extra header names of every upload with a header.
WITH f AS (SELECT DISTINCT file_id, header FROM landing_files WHERE header IS NOT NULL),
e AS (SELECT ['date','platform','campaign_type','industry','country','impressions','clicks','CTR','CPC','ad_spend','conversions','CPA','revenue','ROAS'] AS expected)
SELECT file_id,
       len(list_filter(expected, lambda x: NOT list_contains(header, x))) = 0 AS header_ok,
       list_sort(list_filter(expected, lambda x: NOT list_contains(header, x))) AS missing_columns,
       list_filter(header, lambda x: NOT list_contains(expected, x)) AS extra_columns
FROM f, e
