"""Reference SQL (DuckDB dialect) for the row slices and building-block jobs.

Defaults: report day 2022-03-28, week 2022-03-22 to 2022-03-28, experiment
period 2022-03-15 to 2022-03-21 with arms 1 (control) and 2 (treatment),
alert window [2022-03-28 00:00, 2022-03-29 00:00).
"""

from socialpulse.plans.etl_sql import AGE_BAND_SQL, _feed_activity, _message_activity, summary_sql

_FEED = ("user_id, post_id, action, time AS ts, gender, age, country, city, os, source, "
         "exp_group")
_DAY = "CAST(time AS DATE) = DATE '2022-03-28'"
_AB = "CAST(time AS DATE) BETWEEN DATE '2022-03-15' AND DATE '2022-03-21'"

PROJECT_COLUMNS_SQL = f"""
SELECT user_id, post_id, action, time AS ts, CAST(time AS DATE) AS event_date,
       time_bucket(INTERVAL '15 minutes', time) AS bucket, {AGE_BAND_SQL} AS age_band,
       os, exp_group
FROM feed_actions
"""

FILTER_DAY_SQL = f"SELECT {_FEED} FROM feed_actions WHERE {_DAY}"

FILTER_TRAILING_WEEK_SQL = f"""
SELECT {_FEED} FROM feed_actions
WHERE time >= TIMESTAMP '2022-03-22 00:00:00' AND time < TIMESTAMP '2022-03-29 00:00:00'
"""

FILTER_DATE_BETWEEN_SQL = f"SELECT {_FEED} FROM feed_actions WHERE {_AB}"

FILTER_CLOSED_BUCKETS_SQL = f"""
SELECT {_FEED} FROM feed_actions
WHERE time >= TIMESTAMP '2022-03-28 00:00:00' AND time < TIMESTAMP '2022-03-29 00:00:00'
"""

FILTER_ARMS_SQL = f"SELECT {_FEED} FROM feed_actions WHERE exp_group IN (1, 2)"

ARM_INDEX_SQL = f"""
SELECT CASE WHEN exp_group = 1 THEN 0 ELSE 1 END AS arm, user_id,
       CAST(count(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes,
       CAST(count(*) FILTER (WHERE action = 'view') AS BIGINT) AS views,
       CASE WHEN count(*) FILTER (WHERE action = 'view') = 0 THEN NULL
            ELSE CAST(count(*) FILTER (WHERE action = 'like') AS DOUBLE)
                 / count(*) FILTER (WHERE action = 'view') END AS ctr
FROM feed_actions WHERE {_AB} AND exp_group IN (1, 2)
GROUP BY exp_group, user_id
"""

JOIN_INNER_SQL = f"""
SELECT f.event_date, f.user_id, f.gender, f.age, f.os,
       CAST(f.likes AS BIGINT) AS likes, CAST(f.views AS BIGINT) AS views,
       CAST(m.messages_sent AS BIGINT) AS messages_sent, CAST(m.users_sent AS BIGINT) AS users_sent,
       CAST(m.messages_received AS BIGINT) AS messages_received,
       CAST(m.users_received AS BIGINT) AS users_received
FROM ({_feed_activity(_DAY)}) f JOIN ({_message_activity(_DAY)}) m USING (event_date, user_id)
"""

AGG_COUNT_SQL = """
SELECT CAST(time AS DATE) AS day, CAST(count(*) AS BIGINT) AS messages,
       CAST(count(city) AS BIGINT) AS with_city
FROM message_actions GROUP BY 1
"""

AGG_RATIO_OF_SUMS_SQL = f"""
SELECT exp_group,
       CAST(count(*) FILTER (WHERE action = 'like') AS BIGINT) AS arm_likes,
       CAST(count(*) FILTER (WHERE action = 'view') AS BIGINT) AS arm_views,
       CASE WHEN count(*) FILTER (WHERE action = 'view') = 0 THEN NULL
            ELSE CAST(count(*) FILTER (WHERE action = 'like') AS DOUBLE)
                 / count(*) FILTER (WHERE action = 'view') END AS arm_ctr
FROM feed_actions WHERE {_AB} GROUP BY exp_group
"""

LIMIT_PROBE_SQL = f"""
SELECT DATE '2022-03-28' AS day, count(*) > 0 AS has_rows
FROM (SELECT 1 FROM feed_actions WHERE {_DAY} LIMIT 10)
"""

CREATE_SUMMARY_TABLE_SQL = summary_sql("TRUE")
