-- Status and report row count of every logged request, by brute force over each scope.
WITH r AS (
  SELECT request_id, route, channel,
    CASE WHEN route NOT IN ('/roas-by-channel', '/roas-by-campaign', '/underperformers', '/rolling-roas', '/wow-efficiency') THEN 404
         WHEN (start_date IS NOT NULL AND (NOT regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR try_strptime(start_date, '%Y-%m-%d') IS NULL))
           OR (end_date IS NOT NULL AND (NOT regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR try_strptime(end_date, '%Y-%m-%d') IS NULL)) THEN 500
         ELSE 200 END AS status,
    COALESCE(CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(start_date, '%Y-%m-%d') AS DATE) END, DATE '1970-01-01') AS s,
    COALESCE(CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(end_date, '%Y-%m-%d') AS DATE) END, DATE '2100-01-01') AS e
  FROM report_requests),
sc AS (SELECT DISTINCT s, e, channel FROM r WHERE status = 200),
f AS (SELECT sc.s, sc.e, sc.channel AS ch, a.platform, a.campaign_type, a.industry, a.country, a.event_date, a.ad_spend, a.revenue
      FROM sc JOIN ad_facts a ON a.event_date BETWEEN sc.s AND sc.e AND (sc.channel IS NULL OR a.platform = sc.channel)),
chn AS (SELECT s, e, ch, COUNT(DISTINCT platform) AS n_ch, COUNT(DISTINCT (platform, event_date)) AS n_day,
               COUNT(DISTINCT (platform, date_trunc('week', event_date))) AS n_week FROM f GROUP BY s, e, ch),
seg AS (SELECT s, e, ch, platform, campaign_type, industry, country, SUM(ad_spend) AS sp,
               CASE WHEN CAST(SUM(ad_spend) * 100 AS HUGEINT) = 0 THEN NULL ELSE CAST(CAST((2 * CAST(SUM(revenue) * 100 AS HUGEINT) * 10000 + CAST(SUM(ad_spend) * 100 AS HUGEINT)) // (2 * CAST(SUM(ad_spend) * 100 AS HUGEINT)) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(18,4)) END AS roas
        FROM f GROUP BY s, e, ch, platform, campaign_type, industry, country),
thr AS (SELECT s, e, ch, COUNT(*) AS n_seg,
          CAST(CAST(quantile_cont(CAST(CAST(sp * 100 AS BIGINT) AS DOUBLE), 0.5) AS DECIMAL(38,2)) * 0.01 AS DECIMAL(24,6)) AS ms,
          CAST(CAST(quantile_cont(CAST(CAST(roas * 10000 AS BIGINT) AS DOUBLE), 0.5) AS DECIMAL(38,2)) * 0.0001 AS DECIMAL(24,6)) AS mr
        FROM seg GROUP BY s, e, ch),
lo AS (SELECT seg.s, seg.e, seg.ch, COUNT(*) FILTER (WHERE sp >= ms AND roas < mr) AS n_loose
       FROM seg JOIN thr ON seg.s = thr.s AND seg.e = thr.e AND seg.ch IS NOT DISTINCT FROM thr.ch GROUP BY seg.s, seg.e, seg.ch)
SELECT r.request_id, r.route, CAST(r.status AS INTEGER) AS status,
  CAST(CASE WHEN r.status <> 200 THEN NULL
       WHEN r.route = '/roas-by-channel' THEN COALESCE(chn.n_ch, 0)
       WHEN r.route = '/roas-by-campaign' THEN COALESCE(thr.n_seg, 0)
       WHEN r.route = '/underperformers' THEN COALESCE(lo.n_loose, 0)
       WHEN r.route = '/rolling-roas' THEN COALESCE(chn.n_day, 0)
       ELSE COALESCE(chn.n_week, 0) END AS BIGINT) AS row_count
FROM r LEFT JOIN chn ON r.s = chn.s AND r.e = chn.e AND r.channel IS NOT DISTINCT FROM chn.ch LEFT JOIN thr ON r.s = thr.s AND r.e = thr.e AND r.channel IS NOT DISTINCT FROM thr.ch LEFT JOIN lo ON r.s = lo.s AND r.e = lo.e AND r.channel IS NOT DISTINCT FROM lo.ch
