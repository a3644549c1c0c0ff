"""Reference SQL (DuckDB dialect) for the report jobs at their default parameters.

Each constant states what the report of the same name returns for
``as_of = 2022-03-29 00:00:00`` (yesterday 2022-03-28, week 2022-03-22 to
2022-03-28), over views named after the raw tables.  Tests run them next to
the Spark jobs and compare the results.
"""

_CTR = ("CASE WHEN {v} = 0 THEN NULL ELSE CAST({l} AS DOUBLE) / {v} END")


def _label(x: str) -> str:
    return (f"CASE WHEN {x} IS NULL THEN NULL WHEN {x} > 0 "
            f"THEN '- ' || CAST(round(abs({x} * 100), 2) AS VARCHAR) || '%' "
            f"ELSE '+ ' || CAST(round(abs({x} * 100), 2) AS VARCHAR) || '%' END")


FEED_KPIS_DAY_SQL = """
WITH k AS (
  SELECT count(DISTINCT user_id) AS dau,
         count(*) FILTER (WHERE action = 'view') AS views,
         count(*) FILTER (WHERE action = 'like') AS likes
  FROM feed_actions WHERE CAST(time AS DATE) = DATE '2022-03-28')
SELECT DATE '2022-03-28' AS day, CAST(dau AS BIGINT) AS dau, CAST(views AS BIGINT) AS views,
       CAST(likes AS BIGINT) AS likes, """ + _CTR.format(v="views", l="likes") + """ AS ctr
FROM k
"""

FEED_KPIS_WEEK_SQL = """
SELECT CAST(time AS DATE) AS day,
       CAST(count(DISTINCT user_id) AS BIGINT) AS dau,
       CAST(count(*) FILTER (WHERE action = 'view') AS BIGINT) AS views,
       CAST(count(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes,
       CASE WHEN count(*) FILTER (WHERE action = 'view') = 0 THEN NULL
            ELSE CAST(count(*) FILTER (WHERE action = 'like') AS DOUBLE)
                 / count(*) FILTER (WHERE action = 'view') END AS ctr
FROM feed_actions
WHERE time >= TIMESTAMP '2022-03-22 00:00:00' AND time < TIMESTAMP '2022-03-29 00:00:00'
GROUP BY 1 ORDER BY 1
"""

SERVICE_CHANGES_SQL = """
WITH f AS (SELECT CAST(time AS DATE) AS day, count(DISTINCT user_id) AS dau, count(*) AS n
           FROM feed_actions GROUP BY 1),
     m AS (SELECT CAST(time AS DATE) AS day, count(DISTINCT user_id) AS dau, count(*) AS n
           FROM message_actions GROUP BY 1),
     s AS (
  SELECT 'feed' AS service,
         coalesce((SELECT dau FROM f WHERE day = DATE '2022-03-28'), 0) AS dau,
         coalesce((SELECT dau FROM f WHERE day = DATE '2022-03-27'), 0) AS d1,
         coalesce((SELECT dau FROM f WHERE day = DATE '2022-03-22'), 0) AS d6,
         CAST(NULL AS BIGINT) AS messages
  UNION ALL
  SELECT 'messenger',
         coalesce((SELECT dau FROM m WHERE day = DATE '2022-03-28'), 0),
         coalesce((SELECT dau FROM m WHERE day = DATE '2022-03-27'), 0),
         coalesce((SELECT dau FROM m WHERE day = DATE '2022-03-22'), 0),
         coalesce((SELECT n FROM m WHERE day = DATE '2022-03-28'), 0)),
     c AS (SELECT *, CASE WHEN d1 = 0 THEN NULL ELSE 1 - CAST(dau AS DOUBLE) / d1 END AS drop_day,
                     CASE WHEN d6 = 0 THEN NULL ELSE 1 - CAST(dau AS DOUBLE) / d6 END AS drop_week
           FROM s)
SELECT service, CAST(dau AS BIGINT) AS dau, drop_day, drop_week,
       """ + _label("drop_day") + """ AS label_day,
       """ + _label("drop_week") + """ AS label_week,
       CAST(messages AS BIGINT) AS messages
FROM c
"""

AUDIENCE_BY_DAY_SQL = """
WITH fw AS (SELECT CAST(time AS DATE) AS day, user_id FROM feed_actions
            WHERE time >= TIMESTAMP '2022-03-22 00:00:00' AND time < TIMESTAMP '2022-03-29 00:00:00'),
     mw AS (SELECT CAST(time AS DATE) AS day, user_id FROM message_actions
            WHERE time >= TIMESTAMP '2022-03-22 00:00:00' AND time < TIMESTAMP '2022-03-29 00:00:00')
SELECT day, 'feed_all' AS variable, CAST(count(DISTINCT user_id) AS BIGINT) AS value FROM fw GROUP BY day
UNION ALL
SELECT day, 'feed_only', CAST(count(DISTINCT user_id) AS BIGINT) FROM fw
WHERE user_id NOT IN (SELECT user_id FROM message_actions WHERE user_id IS NOT NULL) GROUP BY day
UNION ALL
SELECT day, 'message', CAST(count(DISTINCT user_id) AS BIGINT) FROM mw GROUP BY day
"""

TOP_POSTS_SQL = """
WITH p AS (
  SELECT post_id,
         count(*) FILTER (WHERE action = 'view') AS views,
         count(*) FILTER (WHERE action = 'like') AS likes,
         count(DISTINCT user_id) AS reach
  FROM feed_actions
  WHERE time >= TIMESTAMP '2022-03-22 00:00:00' AND time < TIMESTAMP '2022-03-29 00:00:00'
  GROUP BY post_id)
SELECT CAST(row_number() OVER (ORDER BY views DESC, post_id) AS INTEGER) AS rank,
       post_id, CAST(views AS BIGINT) AS views, CAST(likes AS BIGINT) AS likes,
       """ + _CTR.format(v="views", l="likes") + """ AS ctr, CAST(reach AS BIGINT) AS reach
FROM p ORDER BY views DESC, post_id LIMIT 100
"""

FEED_ONLY_USERS_DAY_SQL = """
SELECT user_id,
       CAST(count(*) FILTER (WHERE action = 'view') AS BIGINT) AS views,
       CAST(count(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes
FROM feed_actions
WHERE CAST(time AS DATE) = DATE '2022-03-28'
  AND user_id NOT IN (SELECT user_id FROM message_actions WHERE user_id IS NOT NULL)
GROUP BY user_id
"""

FEED_USERS_WHO_MESSAGE_SQL = """
WITH u AS (SELECT DISTINCT user_id FROM feed_actions WHERE CAST(time AS DATE) = DATE '2022-03-28'),
     s AS (SELECT DISTINCT user_id FROM message_actions)
SELECT DATE '2022-03-28' AS day, CAST(count(*) AS BIGINT) AS feed_users,
       CAST(count(*) FILTER (WHERE user_id IN (SELECT user_id FROM s)) AS BIGINT) AS senders,
       CAST(count(*) FILTER (WHERE user_id NOT IN (SELECT user_id FROM s WHERE user_id IS NOT NULL))
            AS BIGINT) AS feed_only
FROM u
"""

DAILY_SERVICE_METRICS_SQL = """
WITH f AS (SELECT CAST(time AS DATE) AS day, count(DISTINCT user_id) AS dau_feed,
                  count(*) FILTER (WHERE action = 'view') AS views,
                  count(*) FILTER (WHERE action = 'like') AS likes
           FROM feed_actions GROUP BY 1),
     m AS (SELECT CAST(time AS DATE) AS day, count(DISTINCT user_id) AS senders, count(*) AS messages
           FROM message_actions GROUP BY 1),
     o AS (SELECT CAST(time AS DATE) AS day, count(DISTINCT user_id) AS feed_only
           FROM feed_actions
           WHERE user_id NOT IN (SELECT user_id FROM message_actions WHERE user_id IS NOT NULL)
           GROUP BY 1),
     d AS (SELECT day FROM f UNION SELECT day FROM m)
SELECT d.day,
       CAST(coalesce(f.dau_feed, 0) AS BIGINT) AS dau_feed,
       CAST(coalesce(f.views, 0) AS BIGINT) AS views,
       CAST(coalesce(f.likes, 0) AS BIGINT) AS likes,
       CASE WHEN coalesce(f.views, 0) = 0 THEN NULL
            ELSE CAST(f.likes AS DOUBLE) / f.views END AS ctr,
       CAST(coalesce(m.senders, 0) AS BIGINT) AS senders,
       CAST(coalesce(m.messages, 0) AS BIGINT) AS messages,
       CAST(coalesce(o.feed_only, 0) AS BIGINT) AS feed_only
FROM d LEFT JOIN f USING (day) LEFT JOIN m USING (day) LEFT JOIN o USING (day)
"""

FEED_REPORT_CHART_SERIES_SQL = "WITH w AS (" + FEED_KPIS_WEEK_SQL + """)
SELECT day, 'dau' AS metric, CAST(dau AS DOUBLE) AS value FROM w
UNION ALL SELECT day, 'views', CAST(views AS DOUBLE) FROM w
UNION ALL SELECT day, 'likes', CAST(likes AS DOUBLE) FROM w
UNION ALL SELECT day, 'ctr', ctr FROM w
"""
