"""Reference SQL (DuckDB dialect) for the alert jobs.

The default alert window is [2022-03-28 00:00, 2022-03-29 00:00) (as_of
2022-03-29 00:00:00); replay queries cover the whole history.  The SQL is
assembled from CTE templates that mirror the definitions: 15-minute buckets,
an as-of join of messenger buckets onto feed buckets, row-framed trailing
statistics and a smoothing mean.
"""

_WINDOW = ("time >= TIMESTAMP '2022-03-28 00:00:00' "
           "AND time < TIMESTAMP '2022-03-29 00:00:00'")


def series_ctes(where: str = _WINDOW, feed_rows: str = "feed_actions",
                message_rows: str = "message_actions") -> str:
    """CTEs fb (feed buckets), mb (messenger buckets), al (aligned) and series (long rows).

    ``feed_rows`` and ``message_rows`` name the relations holding the raw event rows.
    """
    feed = ["users_feed", "views", "likes", "ctr"]
    msg = ["users_messenger", "messages"]
    parts = [f"SELECT '{m}' AS metric, ts, CAST({m} AS DOUBLE) AS value, "
             f"CAST(NULL AS TIMESTAMP) AS matched_ts FROM al" for m in feed]
    parts += [f"SELECT '{m}' AS metric, ts, CAST({m} AS DOUBLE) AS value, matched_ts FROM al"
              for m in msg]
    union = "\n  UNION ALL ".join(parts)
    return f"""
fb AS (
  SELECT time_bucket(INTERVAL '15 minutes', time) AS ts,
         count(DISTINCT user_id) AS users_feed,
         count(*) FILTER (WHERE action = 'view') AS views,
         count(*) FILTER (WHERE action = 'like') AS likes,
         CASE WHEN count(*) FILTER (WHERE action = 'view') = 0 THEN NULL
              ELSE CAST(count(*) FILTER (WHERE action = 'like') AS DOUBLE)
                   / count(*) FILTER (WHERE action = 'view') END AS ctr
  FROM {feed_rows} WHERE {where} GROUP BY 1),
mb AS (
  SELECT time_bucket(INTERVAL '15 minutes', time) AS ts,
         count(DISTINCT user_id) AS users_messenger, count(*) AS messages
  FROM {message_rows} WHERE {where} GROUP BY 1),
al AS (
  SELECT fb.*, mb.ts AS matched_ts, mb.users_messenger, mb.messages
  FROM fb ASOF LEFT JOIN mb ON fb.ts >= mb.ts),
series AS (
  {union})"""


def _smooth_frame(n: int, centered: bool) -> str:
    ahead = (n + 1) // 2 - 1 if centered else 0
    return f"ROWS BETWEEN {n // 2} PRECEDING AND {ahead} FOLLOWING"


def bands_cte(name: str, source: str, kind: str, a: float, n: int, centered: bool,
              metrics: tuple[str, ...] | None = None) -> str:
    """CTE ``name`` with (metric, ts, value, low, up, is_outside) over ``source``."""
    where = ("WHERE metric IN (" + ", ".join(f"'{m}'" for m in metrics) + ")") if metrics else ""
    full = f"count(value) OVER w = {n}"
    if kind == "sigma":
        raw_up = f"CASE WHEN {full} THEN avg(value) OVER w + {a} * stddev_samp(value) OVER w END"
        raw_low = f"CASE WHEN {full} THEN avg(value) OVER w - {a} * stddev_samp(value) OVER w END"
    else:
        q25 = "quantile_cont(value, 0.25) OVER w"
        q75 = "quantile_cont(value, 0.75) OVER w"
        raw_up = f"CASE WHEN {full} THEN {q75} + {a} * ({q75} - {q25}) END"
        raw_low = f"CASE WHEN {full} THEN {q25} - {a} * ({q75} - {q25}) END"
    return f"""
{name}_raw AS (
  SELECT metric, ts, value, {raw_up} AS raw_up, {raw_low} AS raw_low FROM {source} {where}
  WINDOW w AS (PARTITION BY metric ORDER BY ts ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING)),
{name}_sm AS (
  SELECT metric, ts, value, avg(raw_low) OVER v AS low, avg(raw_up) OVER v AS up
  FROM {name}_raw WINDOW v AS (PARTITION BY metric ORDER BY ts {_smooth_frame(n, centered)})),
{name} AS (
  SELECT metric, ts, value, low, up,
         CASE WHEN value IS NULL OR low IS NULL OR up IS NULL THEN false
              ELSE round(value, 6) < round(low, 6) OR round(value, 6) > round(up, 6) END AS is_outside
  FROM {name}_sm)"""


def judged_ctes(centered: bool) -> str:
    """CTE ``judged``: sigma bands for the count metrics, IQR bands for the rest."""
    return (bands_cte("sig", "series", "sigma", 3.0, 9, centered, ("users_feed", "views", "likes"))
            + "," + bands_cte("iqr", "series", "iqr", 4.0, 6, centered,
                              ("ctr", "users_messenger", "messages"))
            + """,
judged AS (
  SELECT metric, ts, value, low, up, is_outside AS is_alert FROM sig
  UNION ALL SELECT metric, ts, value, low, up, is_outside FROM iqr)""")


def _label(x: str) -> str:
    return (f"CASE WHEN {x} IS NULL THEN NULL WHEN {x} > 0 "
            f"THEN '- ' || CAST(round(abs({x} * 100), 2) AS VARCHAR) || '%' "
            f"ELSE '+ ' || CAST(round(abs({x} * 100), 2) AS VARCHAR) || '%' END")


_CHANGE = ("CASE WHEN value IS NULL OR prev_value IS NULL OR prev_value = 0 THEN NULL "
           "ELSE 1 - value / prev_value END")

FEED_METRICS_15MIN_SQL = "WITH " + series_ctes() + """
SELECT ts, CAST(ts AS DATE) AS date, strftime(ts, '%H:%M') AS hm,
       CAST(users_feed AS BIGINT) AS users_feed, CAST(views AS BIGINT) AS views,
       CAST(likes AS BIGINT) AS likes, ctr
FROM fb
"""

MESSAGE_METRICS_15MIN_SQL = "WITH " + series_ctes() + """
SELECT ts, CAST(users_messenger AS BIGINT) AS users_messenger, CAST(messages AS BIGINT) AS messages
FROM mb
"""

ALIGNED_METRIC_SERIES_SQL = "WITH " + series_ctes() + """
SELECT metric, ts, value, matched_ts FROM series
"""

ANOMALY_SIGMA_BANDS_SQL = ("WITH " + series_ctes() + ","
                           + bands_cte("b", "series", "sigma", 3.0, 9, True)
                           + "\nSELECT * FROM b")

ANOMALY_IQR_BANDS_SQL = ("WITH " + series_ctes() + ","
                         + bands_cte("b", "series", "iqr", 4.0, 6, True)
                         + "\nSELECT * FROM b")

TRAILING_BASELINE_STATS_SQL = "WITH " + series_ctes() + """
SELECT metric, ts, value,
       CASE WHEN count(value) OVER w = 9 THEN avg(value) OVER w END AS mean,
       CASE WHEN count(value) OVER w = 9 THEN stddev_samp(value) OVER w END AS std,
       CASE WHEN count(value) OVER w = 9 THEN quantile_cont(value, 0.25) OVER w END AS q25,
       CASE WHEN count(value) OVER w = 9 THEN quantile_cont(value, 0.75) OVER w END AS q75
FROM series
WINDOW w AS (PARTITION BY metric ORDER BY ts ROWS BETWEEN 9 PRECEDING AND 1 PRECEDING)
"""

LATEST_BUCKET_CHANGE_SQL = "WITH " + series_ctes() + """,
p AS (SELECT metric, ts, value,
             lag(ts) OVER (PARTITION BY metric ORDER BY ts) AS prev_ts,
             lag(value) OVER (PARTITION BY metric ORDER BY ts) AS prev_value,
             row_number() OVER (PARTITION BY metric ORDER BY ts DESC) AS rn
      FROM series),
c AS (SELECT *, """ + _CHANGE + """ AS change FROM p WHERE rn = 1)
SELECT metric, ts, value, prev_ts, prev_value, change, """ + _label("change") + """ AS label FROM c
"""

ALERT_VERDICTS_SQL = "WITH " + series_ctes() + "," + judged_ctes(True) + """,
p AS (SELECT *, lag(value) OVER (PARTITION BY metric ORDER BY ts) AS prev_value,
             row_number() OVER (PARTITION BY metric ORDER BY ts DESC) AS rn
      FROM judged),
c AS (SELECT *, """ + _CHANGE + """ AS change FROM p WHERE rn = 1)
SELECT metric, ts, value, low, up, is_alert, prev_value, change,
       """ + _label("change") + """ AS label
FROM c
"""

ALERT_REPLAY_SQL = ("WITH " + series_ctes("TRUE") + "," + judged_ctes(False)
                    + "\nSELECT metric, ts, value, low, up, is_alert FROM judged")

ALERT_COUNTS_REPLAY_SQL = ("WITH " + series_ctes("TRUE") + "," + judged_ctes(False) + """
SELECT metric, CAST(count(*) AS BIGINT) AS buckets,
       CAST(count(*) FILTER (WHERE is_alert) AS BIGINT) AS alerts,
       min(ts) FILTER (WHERE is_alert) AS first_alert,
       max(ts) FILTER (WHERE is_alert) AS last_alert
FROM judged GROUP BY metric""")


def alert_text_sql(metric: str = "metric", ts: str = "ts", value: str = "value",
                   label: str = "label") -> str:
    return (f"'Metric ' || {metric} || ' at ' || strftime({ts}, '%H:%M') || ': current value ' "
            f"|| printf('%.2f', round({value}, 2)) || ', change ' || coalesce({label}, 'n/a') "
            f"|| ' from the previous bucket'")


def outbox_append_sql(candidates_cte: str, outbox: str = "alert_history") -> str:
    """``outbox`` plus the candidates whose (kind, ts, metric) is new, least text per key."""
    return f"""
cand AS ({candidates_cte}),
uniq AS (SELECT kind, ts, metric, min(text) AS text FROM cand GROUP BY kind, ts, metric),
fresh AS (SELECT u.* FROM uniq u WHERE NOT EXISTS (
  SELECT 1 FROM {outbox} h WHERE h.kind IS NOT DISTINCT FROM u.kind
    AND h.ts IS NOT DISTINCT FROM u.ts AND h.metric IS NOT DISTINCT FROM u.metric))
SELECT kind, ts, metric, text FROM {outbox}
UNION ALL SELECT kind, ts, metric, text FROM fresh"""


def verdict_ctes(centered: bool = True, latest_only: bool = True) -> str:
    """CTE ``v`` over ``judged``: verdict rows with prev_value, change and label."""
    latest = ",\n             row_number() OVER (PARTITION BY metric ORDER BY ts DESC) AS rn" \
        if latest_only else ""
    where = "WHERE rn = 1" if latest_only else ""
    return f"""
p AS (SELECT *, lag(value) OVER (PARTITION BY metric ORDER BY ts) AS prev_value{latest}
      FROM judged),
c AS (SELECT *, {_CHANGE} AS change FROM p {where}),
v AS (SELECT *, {_label("change")} AS label FROM c)"""

ALERT_CHART_SERIES_SQL = ("WITH " + series_ctes() + "," + judged_ctes(True) + ","
                          + verdict_ctes(True, True) + """
SELECT j.metric, j.ts, j.value, j.low, j.up, j.is_alert, v.is_alert AS alerting
FROM judged j JOIN v ON j.metric = v.metric
""")
