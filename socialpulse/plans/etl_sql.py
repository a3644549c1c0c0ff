"""Reference SQL (DuckDB dialect) for the ETL jobs at their default parameters.

The reported day is 2022-03-28 (the day before the default as_of).
"""

AGE_BAND_SQL = ("CASE WHEN age < 18 THEN '0 - 18' WHEN age < 24 THEN '19-24' "
                "WHEN age < 34 THEN '25-34' WHEN age < 44 THEN '35-44' "
                "WHEN age < 54 THEN '45-54' ELSE '55+' END")


def _feed_activity(day_filter: str) -> str:
    return f"""
    SELECT CAST(time AS DATE) AS event_date, user_id, gender, {AGE_BAND_SQL} AS age, os,
           count(*) FILTER (WHERE action = 'like') AS likes,
           count(*) FILTER (WHERE action = 'view') AS views
    FROM feed_actions WHERE {day_filter} GROUP BY 1, 2, 3, 4, 5"""


def _message_activity(day_filter: str) -> str:
    return f"""
    SELECT s.event_date, s.user_id, s.messages_sent, s.users_sent,
           r.messages_received, r.users_received
    FROM (SELECT CAST(time AS DATE) AS event_date, user_id, count(*) AS messages_sent,
                 count(DISTINCT reciever_id) AS users_sent
          FROM message_actions WHERE {day_filter} GROUP BY 1, 2) s
    LEFT JOIN (SELECT CAST(time AS DATE) AS event_date, reciever_id AS user_id,
                      count(*) AS messages_received, count(DISTINCT user_id) AS users_received
               FROM message_actions WHERE {day_filter} GROUP BY 1, 2) r
    USING (event_date, user_id)"""


def summary_sql(day_filter: str) -> str:
    """Summary rows of the days matching ``day_filter`` (a condition on feed and message rows)."""
    return f"""
    SELECT fa.event_date, CAST(fa.gender AS BIGINT) AS gender, fa.age, fa.os,
           CAST(coalesce(sum(views), 0) AS BIGINT) AS views,
           CAST(coalesce(sum(likes), 0) AS BIGINT) AS likes,
           CAST(coalesce(sum(messages_received), 0) AS BIGINT) AS messages_received,
           CAST(coalesce(sum(messages_sent), 0) AS BIGINT) AS messages_sent,
           CAST(coalesce(sum(users_received), 0) AS BIGINT) AS users_received,
           CAST(coalesce(sum(users_sent), 0) AS BIGINT) AS users_sent
    FROM ({_feed_activity(day_filter)}) fa
    JOIN ({_message_activity(day_filter)}) ma USING (event_date, user_id)
    WHERE fa.gender IS NOT NULL AND fa.os IS NOT NULL
    GROUP BY 1, 2, 3, 4"""


_D = "CAST(time AS DATE) = DATE '2022-03-28'"

USER_FEED_ACTIVITY_SQL = f"""
SELECT event_date, user_id, gender, age, os, CAST(likes AS BIGINT) AS likes,
       CAST(views AS BIGINT) AS views
FROM ({_feed_activity(_D)})
"""

USER_MESSAGE_ACTIVITY_SQL = f"""
SELECT user_id, CAST(messages_sent AS BIGINT) AS messages_sent,
       CAST(users_sent AS BIGINT) AS users_sent,
       CAST(messages_received AS BIGINT) AS messages_received,
       CAST(users_received AS BIGINT) AS users_received
FROM ({_message_activity(_D)})
"""

DEMOGRAPHIC_SUMMARY_SQL = summary_sql(_D)

DEMOGRAPHIC_SUMMARY_AS_WRITTEN_SQL = f"""
WITH d AS (SELECT * FROM message_actions WHERE {_D}),
     pairs AS (SELECT CAST(time AS DATE) AS event_date, user_id, count(reciever_id) AS messages_sent,
                      count(DISTINCT reciever_id) AS users_sent
               FROM d GROUP BY CAST(time AS DATE), user_id, reciever_id, gender, age, os),
     r AS (SELECT CAST(time AS DATE) AS event_date, reciever_id AS uid,
                  count(reciever_id) AS messages_received, 1 AS users_received
           FROM d GROUP BY 1, 2),
     pm AS (SELECT pairs.*, r.messages_received, r.users_received
            FROM pairs LEFT JOIN r ON pairs.event_date = r.event_date AND pairs.user_id = r.uid)
SELECT fa.event_date, CAST(fa.gender AS BIGINT) AS gender, fa.age, fa.os,
       CAST(coalesce(sum(views), 0) AS BIGINT) AS views,
       CAST(coalesce(sum(likes), 0) AS BIGINT) AS likes,
       CAST(coalesce(sum(messages_received), 0) AS BIGINT) AS messages_received,
       CAST(coalesce(sum(messages_sent), 0) AS BIGINT) AS messages_sent,
       CAST(coalesce(sum(users_received), 0) AS BIGINT) AS users_received,
       CAST(coalesce(sum(users_sent), 0) AS BIGINT) AS users_sent
FROM ({_feed_activity(_D)}) fa JOIN pm USING (event_date, user_id)
WHERE fa.gender IS NOT NULL AND fa.os IS NOT NULL
GROUP BY 1, 2, 3, 4
"""

USER_AGE_BANDS_SQL = f"""
SELECT user_id, age, {AGE_BAND_SQL} AS age_band
FROM (SELECT DISTINCT user_id, age FROM feed_actions)
"""

SUMMARY_LOADED_DAYS_SQL = """
SELECT event_date, CAST(count(*) AS BIGINT) AS rows, CAST(sum(views) AS BIGINT) AS views
FROM summary_history GROUP BY 1
"""

_FEED_COLS = ("user_id, post_id, action, time AS ts, gender, age, country, city, os, "
              "source, exp_group")
_MSG_COLS = ("user_id, reciever_id AS receiver_id, time AS ts, source, exp_group, gender, "
             "age, country, city, os")

INGEST_FEED_ACTIONS_SQL = f"""
SELECT {_FEED_COLS} FROM feed_actions
WHERE user_id IS NOT NULL AND post_id IS NOT NULL AND time IS NOT NULL
  AND action IN ('view', 'like')
"""

INGEST_MESSAGE_ACTIONS_SQL = f"""
SELECT {_MSG_COLS} FROM message_actions
WHERE user_id IS NOT NULL AND reciever_id IS NOT NULL AND time IS NOT NULL
"""

DEDUPE_FEED_ACTIONS_SQL = f"""
SELECT {_FEED_COLS}, CAST(count(*) AS BIGINT) AS copies FROM feed_actions
GROUP BY ALL
"""

DEDUPE_MESSAGE_ACTIONS_SQL = f"""
SELECT {_MSG_COLS}, CAST(count(*) AS BIGINT) AS copies FROM message_actions
GROUP BY ALL
"""

SQL_OVER_EVENTS_SQL = """
SELECT source, os, CAST(count(DISTINCT user_id) AS BIGINT) AS users,
       CAST(count(*) FILTER (WHERE action = 'view') AS BIGINT) AS views,
       CAST(count(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes,
       CASE WHEN count(*) FILTER (WHERE action = 'view') = 0 THEN NULL
            ELSE CAST(count(*) FILTER (WHERE action = 'like') AS DOUBLE)
                 / count(*) FILTER (WHERE action = 'view') END AS ctr
FROM feed_actions WHERE time >= TIMESTAMP '2022-03-01 00:00:00'
GROUP BY source, os
"""

SCAN_FEED_SQL = f"SELECT {_FEED_COLS} FROM feed_actions"

SCAN_MESSAGES_SQL = f"SELECT {_MSG_COLS} FROM message_actions"

_FEED_REASON = ("concat_ws('; ', CASE WHEN user_id IS NULL THEN 'user_id is null' END, "
                "CASE WHEN post_id IS NULL THEN 'post_id is null' END, "
                "CASE WHEN time IS NULL THEN 'time is null' END, "
                "CASE WHEN action IS NULL OR action NOT IN ('view', 'like') "
                "THEN 'action is not ''view'' or ''like''' END)")
_MESSAGE_REASON = ("concat_ws('; ', CASE WHEN user_id IS NULL THEN 'user_id is null' END, "
                   "CASE WHEN reciever_id IS NULL THEN 'reciever_id is null' END, "
                   "CASE WHEN time IS NULL THEN 'time is null' END)")

INGEST_QUARANTINE_SQL = f"""
SELECT * FROM (
  SELECT 'feed_actions' AS source, {_FEED_REASON} AS reason, user_id, post_id AS target_id,
         action, time AS ts
  FROM feed_actions
  UNION ALL
  SELECT 'message_actions', {_MESSAGE_REASON}, user_id, reciever_id, CAST(NULL AS VARCHAR), time
  FROM message_actions)
WHERE reason <> ''
"""

STORED_FEED_DAYS_SQL = """
SELECT user_id, post_id, action, time AS ts, gender, age, country, city, os, source, exp_group,
       CAST(time AS DATE) AS event_date
FROM feed_actions
WHERE CAST(time AS DATE) BETWEEN DATE '2022-03-21' AND DATE '2022-03-27' AND action IN ('view', 'like')
  AND user_id IS NOT NULL AND post_id IS NOT NULL
"""
