"""Independent SQL statements of what the catalog queries return, for DuckDB.

Each constant is one statement over views named ``app_events``,
``purchase_records`` and ``attributed_purchases``.  They restate the rules in
plain SQL (sessions are matched to their opens by number with a join, not
carried along a scan), so comparing them with the Spark queries checks the
Spark plans against a second, simple formulation.  Money is summed as
decimals, like the library does.
"""

# Time text -> timestamp: leading 'yyyy-M-d H:m:s', real dates only.
_PARSE = (
    "try_strptime(regexp_extract({c}, '^\\d{{4}}-\\d{{1,2}}-\\d{{1,2}} "
    "\\d{{1,2}}:\\d{{1,2}}:\\d{{1,2}}'), '%Y-%m-%d %H:%M:%S')"
)


def parse_time(column: str) -> str:
    return _PARSE.format(c=column)


# Dict-style attribute text -> list of (k, v) entries plus a validity flag.
_DECODE_CTE = r"""
decode_body AS (
  SELECT *, replace(substring(attributes, 2, length(attributes) - 2), ' ', '') AS body
  FROM {source}
), decode_pieces AS (
  SELECT *,
    CASE WHEN body = '' THEN ['']
         WHEN regexp_replace(body, ',+$', '') = '' THEN []::VARCHAR[]
         ELSE string_split(regexp_replace(body, ',+$', ''), ',') END AS pieces
  FROM decode_body
), decode_parts AS (
  SELECT *, list_transform(pieces, lambda p: string_split(regexp_replace(p, ':+$', ''), ':')) AS parts
  FROM decode_pieces
), {name} AS (
  SELECT * EXCLUDE (body, pieces, parts),
    attributes IS NOT NULL AND length(attributes) >= 2
      AND coalesce(list_bool_and(list_transform(parts, lambda ps:
            len(ps) = 2 AND length(ps[1]) >= 2
            AND (NOT starts_with(ps[2], '''') OR length(ps[2]) >= 2))), true) AS attrs_ok,
    list_transform(parts, lambda ps: {{'k': substring(ps[1], 2, length(ps[1]) - 2),
      'v': CASE WHEN starts_with(ps[2], '''') THEN substring(ps[2], 2, length(ps[2]) - 2)
                ELSE ps[2] END}}) AS entries
  FROM decode_parts
)"""


def decode_cte(source: str, name: str) -> str:
    return _DECODE_CTE.format(source=source, name=name)


def lookup(key: str) -> str:
    """Value of ``key`` in the decoded entries (last one wins), null when malformed."""
    return f"CASE WHEN attrs_ok THEN list_filter(entries, lambda e: e.k = '{key}')[-1].v END"


# Used open and purchase events with decoded keys and a per-user sequence.
_USED = (
    "WITH used_raw AS (\n"
    "  SELECT userId, eventId, eventType, attributes, "
    + parse_time("eventTime")
    + " AS ts\n"
    "  FROM app_events\n"
    "  WHERE userId IS NOT NULL AND eventType IN ('app_open', 'purchase')\n"
    "), "
    + decode_cte("(SELECT * FROM used_raw WHERE ts IS NOT NULL)", "used_dec")
    + """, used AS (
  SELECT userId, eventId, eventType, ts, attributes,
    CASE WHEN eventType = 'app_open' THEN 0 ELSE 1 END AS rk,
    """
    + lookup("campaign_id")
    + """ AS campaign_id,
    """
    + lookup("channel_id")
    + """ AS channel_id,
    """
    + lookup("purchase_id")
    + """ AS purchase_id
  FROM used_dec
), numbered AS (
  SELECT *,
    SUM(CASE WHEN rk = 0 THEN 1 ELSE 0 END) OVER (
      PARTITION BY userId ORDER BY ts, rk, eventId, attributes NULLS FIRST
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS seq,
    ROW_NUMBER() OVER (
      PARTITION BY userId ORDER BY ts, rk, eventId, attributes NULLS FIRST) AS pos
  FROM used
), opens AS (
  SELECT userId, seq, campaign_id, channel_id, ts AS open_ts FROM numbered WHERE rk = 0
), billing AS (
  SELECT purchaseId, """
    + parse_time("purchaseTime")
    + """ AS purchaseTime, billingCost, isConfirmed
  FROM purchase_records
)"""
)

_PROJECTION_SELECT = """
SELECT b.purchaseId, b.purchaseTime, b.billingCost, b.isConfirmed,
       p.userId || '#' || CAST(p.seq AS VARCHAR) AS sessionId,
       o.campaign_id AS campaignId, o.channel_id AS channelId
FROM numbered p
JOIN opens o ON o.userId = p.userId AND o.seq = p.seq
JOIN billing b ON b.purchaseId = p.purchase_id
WHERE p.rk = 1 AND p.seq > 0
"""

PURCHASE_PROJECTION = _USED + _PROJECTION_SELECT

PURCHASE_PROJECTION_KEEP_ORPHANS = (
    _USED
    + """
SELECT b.purchaseId, b.purchaseTime, b.billingCost, b.isConfirmed,
       CASE WHEN p.seq > 0 THEN p.userId || '#' || CAST(p.seq AS VARCHAR) END AS sessionId,
       o.campaign_id AS campaignId, o.channel_id AS channelId
FROM numbered p
LEFT JOIN opens o ON o.userId = p.userId AND o.seq = p.seq
JOIN billing b ON b.purchaseId = p.purchase_id
WHERE p.rk = 1
"""
)

PURCHASE_PROJECTION_HISTORICAL_ORPHANS = (
    _USED
    + """, heads AS (
  SELECT userId, campaign_id, channel_id FROM numbered WHERE pos = 1 AND seq = 0
), attributed AS (
  SELECT p.purchase_id, p.userId || '#' || CAST(p.seq AS VARCHAR) AS sessionId,
         o.campaign_id, o.channel_id
  FROM numbered p JOIN opens o ON o.userId = p.userId AND o.seq = p.seq
  WHERE p.rk = 1 AND p.seq > 0
  UNION ALL
  SELECT p.purchase_id, '' AS sessionId, h.campaign_id, h.channel_id
  FROM numbered p JOIN heads h ON h.userId = p.userId
  WHERE p.rk = 1 AND p.seq = 0 AND p.pos > 1
)
SELECT b.purchaseId, b.purchaseTime, b.billingCost, b.isConfirmed, a.sessionId,
       a.campaign_id AS campaignId, a.channel_id AS channelId
FROM attributed a JOIN billing b ON b.purchaseId = a.purchase_id
"""
)

_BY_USER = (
    _USED
    + """, merged AS (
  SELECT userId,
    arg_max(purchase_id, (ts, rk, eventId, purchase_id)) FILTER (WHERE purchase_id IS NOT NULL)
      AS purchase_id,
    arg_max(campaign_id, (ts, rk, eventId, campaign_id)) FILTER (WHERE campaign_id IS NOT NULL)
      AS campaign_id,
    arg_max(channel_id, (ts, rk, eventId, channel_id)) FILTER (WHERE channel_id IS NOT NULL)
      AS channel_id
  FROM used
  GROUP BY userId
)"""
)

PURCHASE_PROJECTION_BY_USER = (
    _BY_USER
    + """
SELECT b.purchaseId, b.purchaseTime, b.billingCost, b.isConfirmed,
       m.userId || '#all' AS sessionId, m.campaign_id AS campaignId, m.channel_id AS channelId
FROM merged m JOIN billing b ON b.purchaseId = m.purchase_id
"""
)

SESSION_ASSIGNMENT = (
    _USED
    + """
SELECT userId, eventId, eventType, ts AS eventTime, seq,
       CASE WHEN seq > 0 THEN userId || '#' || CAST(seq AS VARCHAR) END AS sessionId
FROM numbered
"""
)

PURCHASE_EVENT_ATTRIBUTION = (
    _USED
    + """
SELECT p.purchase_id AS purchaseId, p.userId || '#' || CAST(p.seq AS VARCHAR) AS sessionId,
       o.campaign_id AS campaignId, o.channel_id AS channelId
FROM numbered p JOIN opens o ON o.userId = p.userId AND o.seq = p.seq
WHERE p.rk = 1 AND p.seq > 0
"""
)

# Stored projection as the metric jobs read it.
_STORED = """WITH stored AS (
  SELECT purchaseId, date_trunc('second', purchaseTime) AS purchaseTime, billingCost,
         isConfirmed, sessionId, campaignId, channelId, year, month, date
  FROM attributed_purchases
), sessions AS (
  SELECT campaignId, channelId, COUNT(*) AS sessions
  FROM (SELECT DISTINCT campaignId, channelId, sessionId FROM stored)
  GROUP BY campaignId, channelId
)"""

CAMPAIGN_REVENUE = (
    _STORED
    + """
SELECT campaignId, CAST(SUM(CAST(coalesce(billingCost, 0) AS DECIMAL(20,6))) AS DOUBLE) AS revenue
FROM stored WHERE isConfirmed GROUP BY campaignId
"""
)

TOP_CAMPAIGNS = (
    CAMPAIGN_REVENUE + "ORDER BY revenue DESC, campaignId ASC NULLS LAST LIMIT 10\n"
)

TOP_CAMPAIGNS_SQL = (
    _STORED
    + """
SELECT campaignId, CAST(SUM(CAST(billingCost AS DECIMAL(20,6))) AS DOUBLE) AS revenue
FROM stored WHERE isConfirmed GROUP BY campaignId
ORDER BY revenue DESC NULLS LAST, campaignId ASC NULLS LAST LIMIT 10
"""
)

CHANNEL_SESSIONS = _STORED + "\nSELECT campaignId, channelId, sessions FROM sessions\n"

TOP_CHANNEL = (
    _STORED
    + """
SELECT campaignId, channelId FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY campaignId
                               ORDER BY sessions DESC, channelId ASC NULLS LAST) AS rn
  FROM sessions) WHERE rn = 1
"""
)

TOP_CHANNELS_WITH_TIES = (
    _STORED
    + """
SELECT campaignId, channelId FROM (
  SELECT *, MAX(sessions) OVER (PARTITION BY campaignId) AS best FROM sessions)
WHERE sessions = best
"""
)

TOP_CHANNELS_SQL = TOP_CHANNELS_WITH_TIES

UNBEATEN_CHANNELS = (
    _STORED
    + """
SELECT a.campaignId, a.channelId FROM sessions a
WHERE NOT EXISTS (SELECT 1 FROM sessions b
                  WHERE b.campaignId = a.campaignId AND b.sessions > a.sessions)
"""
)

SCAN_PROJECTION = (
    _STORED
    + """
SELECT purchaseId, purchaseTime, billingCost, isConfirmed, sessionId, campaignId, channelId,
       year, month, date FROM stored
"""
)

LOAD_PURCHASES = (
    "SELECT purchaseId, "
    + parse_time("purchaseTime")
    + " AS purchaseTime, billingCost, isConfirmed FROM purchase_records\n"
)

_PROJECTION_SESSIONS = (
    _USED
    + ", proj AS ("
    + _PROJECTION_SELECT
    + """), sessions AS (
  SELECT campaignId, channelId, COUNT(*) AS sessions
  FROM (SELECT DISTINCT campaignId, channelId, sessionId FROM proj)
  GROUP BY campaignId, channelId
)"""
)

TOP_CHANNELS_FROM_EVENTS = (
    _PROJECTION_SESSIONS
    + """
SELECT campaignId, channelId FROM (
  SELECT *, MAX(sessions) OVER (PARTITION BY campaignId) AS best FROM sessions)
WHERE sessions = best
"""
)

TOP_CAMPAIGNS_BY_USER_ATTRIBUTION = (
    _BY_USER
    + """, proj AS (
  SELECT b.billingCost, b.isConfirmed, m.campaign_id AS campaignId
  FROM merged m JOIN billing b ON b.purchaseId = m.purchase_id
)
SELECT campaignId, CAST(SUM(CAST(coalesce(billingCost, 0) AS DECIMAL(20,6))) AS DOUBLE) AS revenue
FROM proj WHERE isConfirmed GROUP BY campaignId
ORDER BY revenue DESC, campaignId ASC NULLS LAST LIMIT 10
"""
)

# --- reports over the stored projection -----------------------------------------

_CONFIRMED_SUM = "CAST(SUM(CASE WHEN isConfirmed THEN CAST(coalesce(billingCost, 0) AS DECIMAL(20,6)) ELSE 0 END) AS DOUBLE)"

DAILY_CHANNEL_REVENUE = (
    _STORED
    + f"""
SELECT CAST(purchaseTime AS DATE) AS day, channelId, COUNT(*) AS purchases,
       COUNT(*) FILTER (WHERE isConfirmed) AS confirmed_purchases,
       {_CONFIRMED_SUM} AS confirmed_revenue
FROM stored WHERE purchaseTime IS NOT NULL GROUP BY 1, 2
"""
)

TOP_CAMPAIGNS_PER_DAY = (
    _STORED
    + """
SELECT day, CAST(rn AS INTEGER) AS rank, campaignId, revenue FROM (
  SELECT day, campaignId, revenue,
         ROW_NUMBER() OVER (PARTITION BY day ORDER BY revenue DESC, campaignId ASC NULLS LAST) AS rn
  FROM (SELECT CAST(purchaseTime AS DATE) AS day, campaignId,
               CAST(SUM(CAST(coalesce(billingCost, 0) AS DECIMAL(20,6))) AS DOUBLE) AS revenue
        FROM stored WHERE purchaseTime IS NOT NULL AND isConfirmed GROUP BY 1, 2))
WHERE rn <= 3
"""
)

CAMPAIGN_CHANNEL_ROLLUP = (
    _STORED
    + """, c AS (SELECT * FROM stored WHERE isConfirmed)
SELECT 'campaign_channel' AS level, campaignId, channelId,
       CAST(SUM(CAST(coalesce(billingCost, 0) AS DECIMAL(20,6))) AS DOUBLE) AS revenue, COUNT(*) AS purchases
FROM c GROUP BY campaignId, channelId
UNION ALL
SELECT 'campaign', campaignId, NULL, CAST(SUM(CAST(coalesce(billingCost, 0) AS DECIMAL(20,6))) AS DOUBLE), COUNT(*)
FROM c GROUP BY campaignId
UNION ALL
SELECT 'total', NULL, NULL, CAST(SUM(CAST(coalesce(billingCost, 0) AS DECIMAL(20,6))) AS DOUBLE), COUNT(*) FROM c
"""
)


def _pivot_sum(channel_condition: str) -> str:
    return (
        "coalesce(CAST(SUM(CASE WHEN isConfirmed AND "
        + channel_condition
        + " THEN CAST(coalesce(billingCost, 0) AS DECIMAL(20,6)) END) AS DOUBLE), 0.0)"
    )


CHANNEL_REVENUE_PIVOT = (
    _STORED
    + "\nSELECT campaignId, "
    + ", ".join(
        f"{_pivot_sum(f'channelId = {chr(39)}{v}{chr(39)}')} AS {k}"
        for k, v in [
            ("search_ads", "SearchAds"),
            ("social_ads", "SocialAds"),
            ("video_ads", "VideoAds"),
            ("display_network", "DisplayNetwork"),
            ("email_digest", "EmailDigest"),
            ("affiliate_links", "AffiliateLinks"),
            ("push_notice", "PushNotice"),
            ("cafe_partners", "CaféPartners"),
        ]
    )
    + ", "
    + _pivot_sum(
        "(channelId IS NULL OR channelId NOT IN ('SearchAds', 'SocialAds', 'VideoAds', "
        "'DisplayNetwork', 'EmailDigest', 'AffiliateLinks', 'PushNotice', 'CaféPartners'))"
    )
    + " AS other_channels\nFROM stored GROUP BY campaignId\n"
)

PROJECTION_PARTITION_SUMMARY = (
    _STORED
    + f"""
SELECT year, month, date, COUNT(*) AS rows, COUNT(DISTINCT purchaseId) AS purchases,
       {_CONFIRMED_SUM} AS confirmed_revenue
FROM stored GROUP BY year, month, date
"""
)

WEEKLY_CHANNEL_SHARE = (
    _STORED
    + """, w AS (
  SELECT CAST(date_trunc('week', purchaseTime) AS DATE) AS week, channelId, COUNT(*) AS sessions
  FROM (SELECT DISTINCT date_trunc('week', purchaseTime) AS purchaseTime, channelId, sessionId
        FROM stored WHERE purchaseTime IS NOT NULL)
  GROUP BY 1, 2)
SELECT week, channelId, sessions, sessions / SUM(sessions) OVER (PARTITION BY week) AS share FROM w
"""
)

HOURLY_PURCHASE_HEATMAP = (
    _STORED
    + f"""
SELECT CAST(isodow(purchaseTime) AS INTEGER) AS weekday, CAST(hour(purchaseTime) AS INTEGER) AS hour,
       COUNT(*) AS purchases, {_CONFIRMED_SUM} AS confirmed_revenue
FROM stored WHERE purchaseTime IS NOT NULL GROUP BY 1, 2
"""
)

# --- reports over the clickstream -----------------------------------------------

_OPENS = (
    "WITH opens_raw AS (\n"
    "  SELECT userId, eventId, attributes, "
    + parse_time("eventTime")
    + " AS ts FROM app_events\n"
    "  WHERE userId IS NOT NULL AND eventType = 'app_open'\n"
    "), "
    + decode_cte("(SELECT * FROM opens_raw WHERE ts IS NOT NULL)", "opens_dec")
    + ", opens AS (SELECT userId, eventId, ts, "
    + lookup("campaign_id")
    + " AS campaignId, "
    + lookup("channel_id")
    + " AS channelId FROM opens_dec)"
)

CAMPAIGN_ACTIVITY_SPAN = (
    _OPENS
    + """
SELECT campaignId, MIN(ts) AS first_open, MAX(ts) AS last_open,
       COUNT(DISTINCT CAST(ts AS DATE)) AS active_days, COUNT(*) AS opens
FROM opens GROUP BY campaignId
"""
)

CAMPAIGN_REACH = (
    _OPENS
    + "\nSELECT campaignId, COUNT(DISTINCT userId) AS users, COUNT(*) AS opens FROM opens GROUP BY campaignId\n"
)

CROSS_CHANNEL_OVERLAP = (
    _OPENS
    + """, uc AS (SELECT DISTINCT userId, channelId FROM opens WHERE channelId IS NOT NULL)
SELECT a.channelId AS channel_a, b.channelId AS channel_b, COUNT(*) AS users
FROM uc a JOIN uc b ON a.userId = b.userId AND a.channelId < b.channelId
GROUP BY 1, 2
"""
)

HEAVY_USER_DETECTION = """
WITH u AS (SELECT userId, COUNT(*) AS events FROM app_events WHERE userId IS NOT NULL GROUP BY userId),
     t AS (SELECT COUNT(*) AS total FROM app_events WHERE userId IS NOT NULL)
SELECT userId, events, events / total AS share FROM u, t WHERE events >= 0.01 * total
"""

LATE_ARRIVAL_REPORT = (
    "WITH r AS (SELECT "
    + parse_time("eventTime")
    + """ AS t, arrived_at FROM app_events),
l AS (SELECT CAST(t AS DATE) AS event_date,
             (epoch_us(arrived_at) - epoch_us(t)) / 1e6 AS lateness FROM r WHERE t IS NOT NULL)
SELECT event_date, COUNT(*) AS rows, COUNT(*) FILTER (WHERE lateness > 7200) AS late_rows,
       MAX(lateness) AS max_lateness_s
FROM l GROUP BY event_date
"""
)

DUPLICATE_PURCHASE_REPORT = """
SELECT purchaseId, COUNT(*) AS copies, COUNT(DISTINCT isConfirmed) AS confirmed_states,
       COUNT(DISTINCT billingCost) AS costs, MIN(arrived_at) AS first_arrived_at,
       MAX(arrived_at) AS last_arrived_at
FROM purchase_records WHERE purchaseId IS NOT NULL GROUP BY purchaseId HAVING COUNT(*) >= 2
"""

ORPHAN_PURCHASE_REPORT = (
    _USED
    + """
SELECT userId, COUNT(*) AS orphan_purchases, MIN(ts) AS first_orphan_time
FROM numbered WHERE rk = 1 AND seq = 0 GROUP BY userId
"""
)

UNMATCHED_PURCHASE_REPORT = (
    _USED
    + """, ev AS (
  SELECT purchase_id AS purchaseId, COUNT(*) AS n FROM used
  WHERE rk = 1 AND purchase_id IS NOT NULL AND purchase_id <> '' GROUP BY 1
), rec AS (
  SELECT purchaseId, COUNT(*) AS n FROM purchase_records WHERE purchaseId IS NOT NULL GROUP BY 1
)
SELECT coalesce(ev.purchaseId, rec.purchaseId) AS purchaseId,
       CASE WHEN rec.n IS NULL THEN 'event_only' ELSE 'record_only' END AS side,
       coalesce(ev.n, rec.n) AS rows
FROM ev FULL OUTER JOIN rec ON ev.purchaseId = rec.purchaseId
WHERE ev.n IS NULL OR rec.n IS NULL
"""
)

USER_RFM = (
    _USED
    + """, conv AS (
  SELECT u.userId, u.ts, b.billingCost FROM used u JOIN billing b ON b.purchaseId = u.purchase_id
  WHERE u.rk = 1 AND b.isConfirmed
)
SELECT userId, MAX(ts) AS last_purchase_time,
       CAST(DATE '2024-01-01' - CAST(MAX(ts) AS DATE) AS INTEGER) AS recency_days,
       COUNT(*) AS frequency,
       CAST(SUM(CAST(coalesce(billingCost, 0) AS DECIMAL(20,6))) AS DOUBLE) AS monetary
FROM conv GROUP BY userId
"""
)

TIME_TO_PURCHASE = (
    _USED
    + """, d AS (
  SELECT o.campaign_id AS campaignId, epoch(p.ts) - epoch(o.open_ts) AS delay
  FROM numbered p JOIN opens o ON o.userId = p.userId AND o.seq = p.seq
  WHERE p.rk = 1 AND p.seq > 0
), r AS (
  SELECT campaignId, delay, ROW_NUMBER() OVER (PARTITION BY campaignId ORDER BY delay) AS i,
         COUNT(*) OVER (PARTITION BY campaignId) AS n,
         AVG(delay) OVER (PARTITION BY campaignId) AS mean_delay_s
  FROM d
)
SELECT campaignId, n AS purchase_events, mean_delay_s, CAST(delay AS BIGINT) AS median_delay_s
FROM r WHERE i = CAST(ceil(n / 2.0) AS BIGINT)
"""
)

FIRST_TOUCH_ATTRIBUTION = (
    _USED
    + """, firsts AS (
  SELECT userId, campaign_id, channel_id, ts FROM numbered WHERE rk = 0 AND seq = 1
)
SELECT b.purchaseId, b.billingCost, b.isConfirmed, f.campaign_id AS campaignId,
       f.channel_id AS channelId, f.ts AS first_open_time
FROM numbered p JOIN firsts f ON f.userId = p.userId
JOIN billing b ON b.purchaseId = p.purchase_id
WHERE p.rk = 1 AND p.seq > 0
"""
)

CHANNEL_ASSISTED_CONVERSIONS = (
    _USED
    + """, placed AS (
  SELECT *, ROW_NUMBER() OVER (
    PARTITION BY userId ORDER BY ts, rk, eventId NULLS FIRST, attributes NULLS FIRST) AS i
  FROM used
), parts AS (
  SELECT *, SUM(rk) OVER (PARTITION BY userId ORDER BY i) - rk AS journey FROM placed
), paths AS (
  SELECT o.userId, o.journey, list(o.channel_id ORDER BY o.i) AS path
  FROM parts o JOIN parts p ON p.userId = o.userId AND p.journey = o.journey AND p.rk = 1
  WHERE o.rk = 0 AND o.channel_id IS NOT NULL
  GROUP BY o.userId, o.journey
), members AS (
  SELECT unnest(list_distinct(path)) AS channelId, path[-1] AS closing FROM paths
)
SELECT channelId, COUNT(*) FILTER (WHERE channelId <> closing) AS assisted_conversions,
       COUNT(*) FILTER (WHERE channelId = closing) AS last_touch_conversions
FROM members GROUP BY channelId
"""
)

CAMPAIGN_LTV = (
    _USED
    + """, firsts AS (
  SELECT userId, campaign_id, ts FROM numbered WHERE rk = 0 AND seq = 1
), sales AS (
  SELECT f.campaign_id, CAST(floor((epoch(p.ts) - epoch(f.ts)) / 604800) AS INTEGER) AS week,
         CAST(coalesce(b.billingCost, 0) AS DECIMAL(20,6)) AS cost
  FROM numbered p JOIN firsts f ON f.userId = p.userId
  JOIN billing b ON b.purchaseId = p.purchase_id
  WHERE p.rk = 1 AND p.seq > 0 AND b.isConfirmed
), campaigns AS (
  SELECT campaign_id, COUNT(*) AS users FROM firsts GROUP BY campaign_id
), grid AS (
  SELECT c.campaign_id, c.users, CAST(unnest(range(0, 1 + coalesce((
    SELECT MAX(week) FROM sales s WHERE s.campaign_id IS NOT DISTINCT FROM c.campaign_id), 0))) AS INTEGER) AS week
  FROM campaigns c
)
SELECT g.campaign_id AS campaignId, g.week, g.users,
       CAST(coalesce(SUM(s.cost) FILTER (WHERE s.week = g.week), 0) AS DOUBLE) AS revenue,
       CAST(coalesce(SUM(s.cost), 0) AS DOUBLE) / g.users AS ltv
FROM grid g LEFT JOIN sales s ON s.campaign_id IS NOT DISTINCT FROM g.campaign_id AND s.week <= g.week
GROUP BY g.campaign_id, g.week, g.users
"""
)

# --- jobs -----------------------------------------------------------------------

_CALENDAR = (
    ", CAST(year(purchaseTime) AS INTEGER) AS year, CAST(month(purchaseTime) AS INTEGER) AS month,"
    " CAST(day(purchaseTime) AS INTEGER) AS date"
)

PROJECTION_JOB = _USED + ", proj AS (" + _PROJECTION_SELECT + ")\nSELECT *" + _CALENDAR + " FROM proj\n"

PROJECTION_JOB_BY_USER = (
    _BY_USER
    + """, proj AS (
SELECT b.purchaseId, b.purchaseTime, b.billingCost, b.isConfirmed,
       m.userId || '#all' AS sessionId, m.campaign_id AS campaignId, m.channel_id AS channelId
FROM merged m JOIN billing b ON b.purchaseId = m.purchase_id)
SELECT *"""
    + _CALENDAR
    + " FROM proj\n"
)

TOP_CAMPAIGNS_JOB = TOP_CAMPAIGNS
TOP_CHANNELS_JOB = TOP_CHANNELS_WITH_TIES
PROJECTION_COMPACTION = SCAN_PROJECTION

ATTRIBUTION_REPORTS_RUN = (
    _USED
    + ", proj AS ("
    + _PROJECTION_SELECT
    + """)
SELECT campaignId, CAST(SUM(CAST(coalesce(billingCost, 0) AS DECIMAL(20,6))) AS DOUBLE) AS revenue
FROM proj WHERE isConfirmed GROUP BY campaignId
ORDER BY revenue DESC, campaignId ASC NULLS LAST LIMIT 10
"""
)

PURCHASE_STATUS_UPSERT = (
    """WITH ranked AS (
  SELECT *, ROW_NUMBER() OVER (
    PARTITION BY purchaseId
    ORDER BY arrived_at DESC,
             CASE WHEN isConfirmed THEN 0 WHEN NOT isConfirmed THEN 1 ELSE 2 END,
             billingCost DESC NULLS LAST, purchaseTime ASC NULLS LAST) AS rn
  FROM purchase_records WHERE purchaseId IS NOT NULL)
SELECT purchaseId, """
    + parse_time("purchaseTime")
    + """ AS purchaseTime, billingCost, isConfirmed, arrived_at FROM ranked WHERE rn = 1
"""
)

EVENT_QUARANTINE = (
    "WITH r AS (SELECT *, CASE WHEN userId IS NULL THEN 'null_user' WHEN "
    + parse_time("eventTime")
    + """ IS NULL THEN 'bad_time'
  WHEN eventType IS NULL OR eventType NOT IN ('app_open', 'search_product', 'view_product_details',
                                               'purchase', 'app_close') THEN 'unknown_type' END AS reason
  FROM app_events)
SELECT userId, eventId, eventType, eventTime, attributes, arrived_at, reason FROM r WHERE reason IS NOT NULL
"""
)

# --- sessions over all five event types -------------------------------------------

_ALL_SESSIONS = (
    "WITH all_raw AS (\n"
    "  SELECT userId, eventId, eventType, attributes, "
    + parse_time("eventTime")
    + """ AS ts FROM app_events
  WHERE userId IS NOT NULL AND eventType IN ('app_open', 'search_product', 'view_product_details',
                                             'purchase', 'app_close')
), """
    + decode_cte("(SELECT * FROM all_raw WHERE ts IS NOT NULL)", "all_dec")
    + """, all_numbered AS (
  SELECT *, """
    + lookup("campaign_id")
    + " AS campaign_id, "
    + lookup("channel_id")
    + """ AS channel_id,
    SUM(CASE WHEN eventType = 'app_open' THEN 1 ELSE 0 END) OVER (
      PARTITION BY userId ORDER BY ts, CASE WHEN eventType = 'app_open' THEN 0 ELSE 1 END,
               eventId, attributes NULLS FIRST
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seq
  FROM all_dec
), per_session AS (
  SELECT e.userId, e.seq, e.userId || '#' || CAST(e.seq AS VARCHAR) AS sessionId,
         MAX(o.campaign_id) AS campaignId, MAX(o.channel_id) AS channelId, MAX(o.ts) AS opened_at,
         MAX(e.ts) AS last_event_at, COUNT(*) AS events,
         COUNT(*) FILTER (WHERE e.eventType = 'purchase') AS purchase_events,
         COUNT(*) FILTER (WHERE e.eventType = 'search_product') AS searches,
         COUNT(*) FILTER (WHERE e.eventType = 'view_product_details') AS views
  FROM all_numbered e
  JOIN (SELECT userId, seq, campaign_id, channel_id, ts FROM all_numbered WHERE eventType = 'app_open') o
    ON o.userId = e.userId AND o.seq = e.seq
  WHERE e.seq > 0
  GROUP BY e.userId, e.seq
)"""
)

SESSION_SUMMARY = (
    _ALL_SESSIONS
    + """
SELECT sessionId, userId, campaignId, channelId, opened_at, last_event_at, events, purchase_events
FROM per_session
"""
)

CAMPAIGN_FUNNEL = (
    _ALL_SESSIONS
    + """
SELECT campaignId, COUNT(*) AS sessions, COUNT(*) FILTER (WHERE searches > 0) AS with_search,
       COUNT(*) FILTER (WHERE views > 0) AS with_view,
       COUNT(*) FILTER (WHERE purchase_events > 0) AS with_purchase,
       (COUNT(*) FILTER (WHERE purchase_events > 0)) / COUNT(*) AS conversion_rate
FROM per_session GROUP BY campaignId
"""
)

COHORT_RETENTION = (
    "WITH a AS (SELECT DISTINCT userId, CAST(date_trunc('week', "
    + parse_time("eventTime")
    + """) AS DATE) AS week
  FROM app_events WHERE userId IS NOT NULL), w AS (SELECT * FROM a WHERE week IS NOT NULL),
c AS (SELECT userId, MIN(week) AS cohort_week FROM w GROUP BY userId),
s AS (SELECT cohort_week, COUNT(*) AS cohort_size FROM c GROUP BY cohort_week)
SELECT c.cohort_week, CAST((w.week - c.cohort_week) / 7 AS INTEGER) AS week_offset,
       COUNT(*) AS active_users, s.cohort_size
FROM w JOIN c USING (userId) JOIN s USING (cohort_week)
GROUP BY c.cohort_week, week_offset, s.cohort_size
"""
)

INACTIVITY_SESSIONS = (
    "WITH r AS (SELECT userId, "
    + parse_time("eventTime")
    + """ AS t FROM app_events WHERE userId IS NOT NULL),
v AS (SELECT * FROM r WHERE t IS NOT NULL),
g AS (SELECT *, CASE WHEN LAG(t) OVER (PARTITION BY userId ORDER BY t) IS NULL
                      OR epoch(t) - epoch(LAG(t) OVER (PARTITION BY userId ORDER BY t)) > 1800
                     THEN 1 ELSE 0 END AS starts FROM v),
n AS (SELECT *, SUM(starts) OVER (PARTITION BY userId ORDER BY t, starts DESC
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS k FROM g)
SELECT userId, MIN(t) AS session_start, MAX(t) AS session_end, COUNT(*) AS events
FROM n GROUP BY userId, k
"""
)

REVENUE_ANOMALIES = (
    _STORED
    + """, d AS (
  SELECT campaignId, CAST(purchaseTime AS DATE) AS day,
         CAST(SUM(CASE WHEN isConfirmed THEN CAST(coalesce(billingCost, 0) AS DECIMAL(20,6)) ELSE 0 END) AS DOUBLE) AS revenue
  FROM stored WHERE campaignId IS NOT NULL AND purchaseTime IS NOT NULL GROUP BY 1, 2
), spans AS (SELECT campaignId, MIN(day) AS f, MAX(day) AS l FROM d GROUP BY 1),
cal AS (SELECT campaignId, CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS day FROM spans),
filled AS (SELECT cal.campaignId, cal.day, coalesce(d.revenue, 0.0) AS revenue
           FROM cal LEFT JOIN d ON d.campaignId = cal.campaignId AND d.day = cal.day),
scored AS (
  SELECT *, COUNT(*) OVER w AS n, AVG(revenue) OVER w AS baseline_mean,
         STDDEV_POP(revenue) OVER w AS baseline_std
  FROM filled
  WINDOW w AS (PARTITION BY campaignId ORDER BY day ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING))
SELECT campaignId, day, revenue, baseline_mean, baseline_std FROM scored
WHERE n = 14 AND baseline_std > 0 AND revenue > baseline_mean + 3 * baseline_std
"""
)

ATTRIBUTION_RULE_DIFF = (
    _BY_USER
    + ", proj AS ("
    + _PROJECTION_SELECT
    + """), s AS (
  SELECT purchaseId, list_sort(list_distinct(list(campaignId) FILTER (WHERE campaignId IS NOT NULL))) AS sc
  FROM proj GROUP BY purchaseId
), u AS (
  SELECT b.purchaseId,
         list_sort(list_distinct(list(m.campaign_id) FILTER (WHERE m.campaign_id IS NOT NULL))) AS uc
  FROM merged m JOIN billing b ON b.purchaseId = m.purchase_id GROUP BY b.purchaseId
)
SELECT coalesce(s.purchaseId, u.purchaseId) AS purchaseId, coalesce(s.sc, []::VARCHAR[]) AS session_campaigns,
       coalesce(u.uc, []::VARCHAR[]) AS user_campaigns
FROM s FULL OUTER JOIN u ON s.purchaseId = u.purchaseId
WHERE len(coalesce(s.sc, []::VARCHAR[])) = 0
   OR coalesce(s.sc, []::VARCHAR[]) <> coalesce(u.uc, []::VARCHAR[])
"""
)

ATTRIBUTION_COVERAGE = (
    _USED
    + """, ids AS (SELECT DISTINCT purchaseId FROM purchase_records WHERE purchaseId IS NOT NULL),
f AS (SELECT CAST(p.ts AS DATE) AS day, p.seq > 0 AS attributed, i.purchaseId IS NOT NULL AS billed
      FROM numbered p LEFT JOIN ids i ON i.purchaseId = p.purchase_id WHERE p.rk = 1)
SELECT day, COUNT(*) AS purchase_events, COUNT(*) FILTER (WHERE attributed) AS attributed_events,
       COUNT(*) FILTER (WHERE NOT attributed) AS orphan_events, COUNT(*) FILTER (WHERE billed) AS billed_events,
       COUNT(*) FILTER (WHERE attributed AND billed) AS projected_events
FROM f GROUP BY day
"""
)

# --- building blocks ------------------------------------------------------------

CONFORM_SCHEMA = SCAN_PROJECTION
SINK_PARTITIONED = SCAN_PROJECTION
SINK_PARQUET = CAMPAIGN_REVENUE
JOIN_PURCHASES = PURCHASE_PROJECTION
CALENDAR_COLUMNS = PROJECTION_JOB

FILTER_CONFIRMED = _STORED + "\nSELECT * FROM stored WHERE isConfirmed\n"

PROJECT_REVENUE = _STORED + "\nSELECT campaignId, coalesce(billingCost, 0.0) AS revenue FROM stored WHERE isConfirmed\n"

DISTINCT_SESSIONS = _STORED + "\nSELECT DISTINCT campaignId, channelId, sessionId FROM stored\n"

FILTER_EVENT_TYPES = (
    _USED + "\nSELECT userId, eventId, eventType, ts AS eventTime, attributes AS attributesText FROM used\n"
)

ORDER_USER_EVENTS = (
    _USED + "\nSELECT userId, eventId, eventType, ts AS eventTime, pos AS position FROM numbered\n"
)

PARSE_TIMESTAMPS = (
    "SELECT eventId, eventTime AS eventTimeText, " + parse_time("eventTime") + " AS eventTime FROM app_events\n"
)

USER_ATTRIBUTIONS = (
    _BY_USER
    + """
SELECT purchase_id AS purchaseId, userId || '#all' AS sessionId, campaign_id AS campaignId,
       channel_id AS channelId
FROM merged WHERE purchase_id IS NOT NULL
"""
)

MERGE_USER_ATTRIBUTES = (
    _BY_USER
    + "\nSELECT userId, purchase_id AS purchaseId, campaign_id AS campaignId, channel_id AS channelId FROM merged\n"
)

# --- decoded maps ---------------------------------------------------------------

# Entries of a well-formed text with later duplicates of a key removed.
_LAST_WINS = (
    "list_filter(entries, lambda e, i: NOT list_contains("
    "list_transform(entries[i + 1:], lambda x: x.k), e.k))"
)

ATTRIBUTE_KEY_PROFILE = (
    "WITH "
    + decode_cte("app_events", "dec")
    + f""", kept AS (
  SELECT eventType, attributes, attrs_ok, {_LAST_WINS} AS kv FROM dec
), pairs AS (
  SELECT eventType, unnest(kv, recursive := true) FROM kept WHERE attrs_ok
)
SELECT eventType, k AS attr_key, COUNT(*) AS rows, COUNT(DISTINCT v) AS distinct_values
FROM pairs GROUP BY eventType, k
UNION ALL
SELECT eventType, NULL AS attr_key, COUNT(*) AS rows, 0 AS distinct_values
FROM kept WHERE attributes IS NOT NULL AND NOT attrs_ok GROUP BY eventType
"""
)

LOAD_CLICKSTREAM = (
    "WITH "
    + decode_cte("app_events", "dec")
    + ", parsed AS (SELECT *, "
    + parse_time("eventTime")
    + f""" AS t FROM dec)
SELECT userId, eventId, eventType, t AS eventTime,
       CASE WHEN attrs_ok THEN map_from_entries({_LAST_WINS}) END AS attributes
FROM parsed
"""
)

CLICKSTREAM_INGEST = (
    "WITH "
    + decode_cte("app_events", "dec")
    + ", parsed AS (SELECT *, "
    + parse_time("eventTime")
    + f""" AS t FROM dec), valid AS (
  SELECT * FROM parsed
  WHERE userId IS NOT NULL AND t IS NOT NULL
    AND eventType IN ('app_open', 'search_product', 'view_product_details', 'purchase', 'app_close')
), ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY eventId ORDER BY arrived_at, userId NULLS FIRST,
         eventType NULLS FIRST, eventTime NULLS FIRST, attributes NULLS FIRST) AS rn
  FROM valid
)
SELECT userId, eventId, eventType, t AS eventTime,
       CASE WHEN attrs_ok THEN map_from_entries({_LAST_WINS}) END AS attributes,
       arrived_at, CAST(t AS DATE) AS event_date
FROM ranked WHERE rn = 1
"""
)

DECODE_ATTRIBUTES = (
    "WITH "
    + decode_cte("app_events", "dec")
    + f"""
SELECT eventId, attributes, CASE WHEN attrs_ok THEN map_from_entries({_LAST_WINS}) END AS attributes_map
FROM dec
"""
)

LOOKUP_ATTRIBUTES = (
    "WITH "
    + decode_cte("app_events", "dec")
    + "\nSELECT eventId, eventType, "
    + lookup("campaign_id")
    + " AS campaignId, "
    + lookup("channel_id")
    + " AS channelId, "
    + lookup("purchase_id")
    + " AS purchaseId FROM dec\n"
)
