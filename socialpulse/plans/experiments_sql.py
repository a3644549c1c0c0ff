"""Reference SQL (DuckDB dialect) for the deterministic experiment jobs.

Defaults: A/B period 2022-03-15 to 2022-03-21, control arm 1, treatment arm 2,
linearized pairs (1, 2) and (0, 3), 50 buckets, alpha 5, 30 histogram bins.

DuckDB has neither xxHash64 nor the t or normal distributions, so this module
spells them out from their public definitions: xxHash64 of a 4-byte input in
128-bit integer arithmetic, and p-values by Simpson integration of the
densities (2,000 intervals).
"""

_M64 = 2 ** 64
# xxHash64 primes, from the published algorithm specification.
PRIME64_1 = 11400714785074694791
PRIME64_2 = 14029467366897019727
PRIME64_3 = 1609587929392839161
PRIME64_5 = 2870177450012600261


def _mul(a: str, b: int) -> str:
    """(a * b) mod 2^64 for 0 <= a < 2^64, without overflowing HUGEINT."""
    hi, lo = b >> 32, b & 0xFFFFFFFF
    return (f"((({a}) * {lo}::HUGEINT + ((({a}) * {hi}::HUGEINT) % 4294967296) * 4294967296) "
            f"% {_M64}::HUGEINT)")


def _xor(a: str, b: str) -> str:
    return f"xor(CAST({a} AS UBIGINT), CAST({b} AS UBIGINT))::HUGEINT"


def _shr(a: str, n: int) -> str:
    return f"(CAST({a} AS UBIGINT) >> {n})::HUGEINT"


def _rotl(a: str, n: int) -> str:
    return f"((({a}) % {2 ** (64 - n)}::HUGEINT) * {2 ** n}::HUGEINT + {_shr(a, 64 - n)})"


def xxh64_u32_steps(source: str, column: str) -> str:
    """CTE chain computing seed-0 xxHash64 of ``column`` as 4 little-endian bytes.

    Reads ``source`` and ends in CTE ``h5`` with columns (k, h), h unsigned.
    """
    start = (PRIME64_5 + 4) % _M64
    return f"""
h0 AS (SELECT DISTINCT {column} AS k,
              ({start}::HUGEINT + 0) AS seed,
              (CAST({column} AS HUGEINT) % 4294967296 + 4294967296) % 4294967296 AS w
       FROM {source}),
h1 AS (SELECT k, {_xor('seed', _mul('w', PRIME64_1))} AS h FROM h0),
h2 AS (SELECT k, ({_mul(_rotl('h', 23), PRIME64_2)} + {PRIME64_3}::HUGEINT) % {_M64}::HUGEINT AS h
       FROM h1),
h3 AS (SELECT k, {_mul(_xor('h', _shr('h', 33)), PRIME64_2)} AS h FROM h2),
h4 AS (SELECT k, {_mul(_xor('h', _shr('h', 29)), PRIME64_3)} AS h FROM h3),
h5 AS (SELECT k, {_xor('h', _shr('h', 32))} AS h FROM h4)"""


def student_p_sql(source: str, keys: str) -> str:
    """CTE ``pt``: ``source`` rows (with t and df) plus p_value, two-sided Student tail.

    p = 1 - 2 * G((df+1)/2) / (sqrt(pi) * G(df/2)) * integral_0^atan(|t|/sqrt(df)) cos^(df-1)(u) du.
    """
    return f"""
pt_grid AS (
  SELECT {keys}, k,
         atan(abs(t) / sqrt(df)) AS theta, df,
         CASE WHEN k = 0 OR k = 2000 THEN 1 WHEN k % 2 = 1 THEN 4 ELSE 2 END AS coef
  FROM {source}, range(0, 2001) r(k) WHERE t IS NOT NULL AND df IS NOT NULL),
pt_int AS (
  SELECT {keys}, sum(coef * pow(cos(theta * k / 2000.0), df - 1)) * max(theta) / 6000.0 AS area,
         max(df) AS df
  FROM pt_grid GROUP BY {keys}),
pt AS (
  SELECT s.*, 1 - 2 * exp(lgamma((i.df + 1) / 2) - lgamma(i.df / 2)) / sqrt(pi()) * i.area AS p_value
  FROM {source} s LEFT JOIN pt_int i USING ({keys}))"""


def normal_p_sql(source: str, keys: str) -> str:
    """CTE ``pn``: ``source`` rows (with z) plus p_value = min(1, 2 * upper normal tail of z)."""
    return f"""
pn_grid AS (
  SELECT {keys}, k, z,
         CASE WHEN k = 0 OR k = 2000 THEN 1 WHEN k % 2 = 1 THEN 4 ELSE 2 END AS coef
  FROM {source}, range(0, 2001) r(k) WHERE z IS NOT NULL),
pn_int AS (
  SELECT {keys},
         sum(coef * exp(-pow(z * k / 2000.0, 2) / 2)) / sqrt(2 * pi()) * max(z) / 6000.0 AS area
  FROM pn_grid GROUP BY {keys}),
pn AS (
  SELECT s.*, CASE WHEN s.z IS NULL THEN NULL ELSE least(1.0, 1 - 2 * i.area) END AS p_value
  FROM {source} s LEFT JOIN pn_int i USING ({keys}))"""


def units_sql(first: str = "2022-03-15", last: str = "2022-03-21", arms: str = "1, 2") -> str:
    return f"""
SELECT exp_group, user_id,
       count(*) FILTER (WHERE action = 'like') AS likes,
       count(*) FILTER (WHERE action = 'view') AS views,
       CASE WHEN count(*) FILTER (WHERE action = 'view') = 0 THEN NULL
            ELSE CAST(count(*) FILTER (WHERE action = 'like') AS DOUBLE)
                 / count(*) FILTER (WHERE action = 'view') END AS ctr
FROM feed_actions
WHERE CAST(time AS DATE) BETWEEN DATE '{first}' AND DATE '{last}' AND exp_group IN ({arms})
GROUP BY exp_group, user_id"""


def welch_sql(source: str, value: str, control: str, treatment: str, by: str) -> str:
    """CTEs ending in ``pt``: Welch columns per ``by`` over ``source`` rows of two arms.

    ``control`` and ``treatment`` are SQL expressions of each row's arms.
    """
    return f"""
w_in AS (SELECT *, CASE WHEN exp_group = {control} THEN 1 WHEN exp_group = {treatment} THEN 0 END AS c
         FROM {source}),
w_agg AS (
  SELECT {by}, count({value}) FILTER (WHERE c = 1) AS n_control,
         count({value}) FILTER (WHERE c = 0) AS n_treatment,
         count(*) FILTER (WHERE {value} IS NULL) AS n_dropped,
         avg({value}) FILTER (WHERE c = 1) AS mean_control,
         avg({value}) FILTER (WHERE c = 0) AS mean_treatment,
         var_samp({value}) FILTER (WHERE c = 1) / count({value}) FILTER (WHERE c = 1) AS vc,
         var_samp({value}) FILTER (WHERE c = 0) / count({value}) FILTER (WHERE c = 0) AS vt
  FROM w_in WHERE c IS NOT NULL GROUP BY {by}),
w_t AS (
  SELECT *, CASE WHEN n_control >= 2 AND n_treatment >= 2 AND vc + vt > 0
                 THEN (mean_control - mean_treatment) / sqrt(vc + vt) END AS t,
            CASE WHEN n_control >= 2 AND n_treatment >= 2 AND vc + vt > 0
                 THEN pow(vc + vt, 2) / (pow(vc, 2) / (n_control - 1) + pow(vt, 2) / (n_treatment - 1))
            END AS df
  FROM w_agg),""" + student_p_sql("w_t", by)


def mann_whitney_sql(source: str, value: str, control: str, treatment: str, by: str) -> str:
    """CTEs ending in ``pn``: Mann-Whitney columns per ``by`` over ``source`` rows."""
    return f"""
m_in AS (SELECT *, CASE WHEN exp_group = {control} THEN 1 WHEN exp_group = {treatment} THEN 0 END AS c
         FROM {source}),
m_r AS (
  SELECT {by}, c, {value} AS v,
         rank() OVER (PARTITION BY {by} ORDER BY {value})
           + (count(*) OVER (PARTITION BY {by}, {value}) - 1) / 2.0 AS r,
         count(*) OVER (PARTITION BY {by}, {value}) AS tie
  FROM m_in WHERE c IS NOT NULL AND {value} IS NOT NULL),
m_t AS (SELECT {by}, sum(pow(cnt, 3) - cnt) AS ties
        FROM (SELECT {by}, v, count(*) AS cnt FROM m_r GROUP BY {by}, v) GROUP BY {by}),
m_agg AS (
  SELECT {by}, count(*) FILTER (WHERE c = 1) AS n_control, count(*) FILTER (WHERE c = 0) AS n_treatment,
         sum(r) FILTER (WHERE c = 1) AS rank_sum
  FROM m_r GROUP BY {by}),
m_d AS (SELECT {by}, count(*) FILTER (WHERE {value} IS NULL) AS n_dropped
        FROM m_in WHERE c IS NOT NULL GROUP BY {by}),
m_u AS (
  SELECT a.*, d.n_dropped, t.ties,
         a.rank_sum - a.n_control * (a.n_control + 1) / 2.0 AS u,
         a.n_control * a.n_treatment / 12.0
           * (a.n_control + a.n_treatment + 1
              - t.ties / ((a.n_control + a.n_treatment) * (a.n_control + a.n_treatment - 1.0))) AS s2
  FROM m_agg a JOIN m_t t USING ({by}) JOIN m_d d USING ({by})),
m_z AS (
  SELECT *, CASE WHEN n_control > 0 AND n_treatment > 0 AND s2 > 0
                 THEN (abs(u - n_control * n_treatment / 2.0) - 0.5) / sqrt(s2) END AS z
  FROM m_u),""" + normal_p_sql("m_z", by)


_ONE = "1 AS one"

USER_CTR_SQL = f"""
SELECT exp_group, user_id, CAST(likes AS BIGINT) AS likes, CAST(views AS BIGINT) AS views, ctr
FROM ({units_sql()})
"""

WELCH_TTEST_CTR_SQL = f"""
WITH u AS (SELECT *, {_ONE} FROM ({units_sql()})),""" + welch_sql("u", "ctr", "1", "2", "one") + """
SELECT 1 AS control, 2 AS treatment, CAST(n_control AS BIGINT) AS n_control,
       CAST(n_treatment AS BIGINT) AS n_treatment, CAST(n_dropped AS BIGINT) AS n_dropped,
       mean_control, mean_treatment, t, df, p_value FROM pt
"""

MANN_WHITNEY_CTR_SQL = f"""
WITH u AS (SELECT *, {_ONE} FROM ({units_sql()})),""" + mann_whitney_sql("u", "ctr", "1", "2", "one") + """
SELECT 1 AS control, 2 AS treatment, CAST(n_control AS BIGINT) AS n_control,
       CAST(n_treatment AS BIGINT) AS n_treatment, CAST(n_dropped AS BIGINT) AS n_dropped,
       u, z, p_value FROM pn
"""


def bucket_ctr_sql(units: str = units_sql(), buckets: int = 50, by: str = "") -> str:
    """CTEs ending in ``b``: per ([by,] exp_group, bucket) users, likes, views, bucket_ctr."""
    by_cols = f"{by}, " if by else ""
    return f"""
bu AS ({units}),""" + xxh64_u32_steps("bu", "user_id") + f""",
b AS (
  SELECT {by_cols}exp_group, CAST(h5.h % {buckets} AS INTEGER) AS bucket, count(*) AS users,
         sum(likes) AS likes, sum(views) AS views,
         CASE WHEN sum(views) = 0 THEN NULL ELSE CAST(sum(likes) AS DOUBLE) / sum(views) END
           AS bucket_ctr
  FROM bu JOIN h5 ON bu.user_id = h5.k GROUP BY ALL)"""


BUCKET_CTR_SQL = "WITH " + bucket_ctr_sql() + """
SELECT exp_group, bucket, CAST(users AS BIGINT) AS users, CAST(likes AS BIGINT) AS likes,
       CAST(views AS BIGINT) AS views, bucket_ctr FROM b
"""

WELCH_BUCKETS_SQL = ("WITH " + bucket_ctr_sql() + ", bb AS (SELECT *, 1 AS one FROM b),"
                     + welch_sql("bb", "bucket_ctr", "1", "2", "one") + """
SELECT 1 AS control, 2 AS treatment, CAST(n_control AS BIGINT) AS n_control,
       CAST(n_treatment AS BIGINT) AS n_treatment, CAST(n_dropped AS BIGINT) AS n_dropped,
       mean_control, mean_treatment, t, df, p_value FROM pt
""")

MANN_WHITNEY_BUCKETS_SQL = ("WITH " + bucket_ctr_sql() + ", bb AS (SELECT *, 1 AS one FROM b),"
                            + mann_whitney_sql("bb", "bucket_ctr", "1", "2", "one") + """
SELECT 1 AS control, 2 AS treatment, CAST(n_control AS BIGINT) AS n_control,
       CAST(n_treatment AS BIGINT) AS n_treatment, CAST(n_dropped AS BIGINT) AS n_dropped,
       u, z, p_value FROM pn
""")

USER_BUCKET_HASH_SQL = "WITH " + xxh64_u32_steps("feed_actions", "user_id") + """
SELECT k AS user_id, CAST(h % 50 AS INTEGER) AS bucket FROM h5
"""


def smoothed_sql(units: str = units_sql(), alpha: float = 5.0) -> str:
    return f"""
su AS ({units}),
g AS (SELECT exp_group, CASE WHEN sum(views) = 0 THEN NULL
                             ELSE CAST(sum(likes) AS DOUBLE) / sum(views) END AS arm_ctr
      FROM su GROUP BY exp_group),
s AS (SELECT su.*, g.arm_ctr,
             CASE WHEN views = 0 AND {alpha} > 0 THEN g.arm_ctr
                  WHEN views + {alpha} = 0 THEN NULL
                  ELSE (likes + {alpha} * g.arm_ctr) / (views + {alpha}) END AS smoothed_ctr
      FROM su JOIN g USING (exp_group))"""


SMOOTHED_CTR_SQL = "WITH " + smoothed_sql() + """
SELECT exp_group, user_id, CAST(likes AS BIGINT) AS likes, CAST(views AS BIGINT) AS views,
       arm_ctr, smoothed_ctr FROM s
"""

WELCH_SMOOTHED_SQL = ("WITH " + smoothed_sql() + ", ss AS (SELECT *, 1 AS one FROM s),"
                      + welch_sql("ss", "smoothed_ctr", "1", "2", "one") + """
SELECT 1 AS control, 2 AS treatment, CAST(n_control AS BIGINT) AS n_control,
       CAST(n_treatment AS BIGINT) AS n_treatment, CAST(n_dropped AS BIGINT) AS n_dropped,
       mean_control, mean_treatment, t, df, p_value FROM pt
""")

_LIN = f"""
lu AS ({units_sql(arms="0, 1, 2, 3")}),
pairs AS (SELECT * FROM (VALUES (1, 2), (0, 3)) v(control, treatment)),
cr AS (SELECT p.control, p.treatment,
              (SELECT CASE WHEN sum(views) = 0 THEN NULL ELSE CAST(sum(likes) AS DOUBLE) / sum(views) END
               FROM lu WHERE exp_group = p.control) AS control_ctr
       FROM pairs p),
lin AS (SELECT cr.control, cr.treatment, lu.exp_group, lu.user_id, lu.likes, lu.views, cr.control_ctr,
               lu.likes - cr.control_ctr * lu.views AS lin_likes
        FROM lu JOIN cr ON lu.exp_group IN (cr.control, cr.treatment))"""

LINEARIZED_LIKES_SQL = "WITH " + _LIN + """
SELECT control, treatment, exp_group, user_id, CAST(likes AS BIGINT) AS likes,
       CAST(views AS BIGINT) AS views, control_ctr, lin_likes FROM lin
"""

WELCH_LINEARIZED_SQL = ("WITH " + _LIN + ","
                        + welch_sql("lin", "lin_likes", "control", "treatment", "control, treatment")
                        + """
SELECT control, treatment, CAST(n_control AS BIGINT) AS n_control,
       CAST(n_treatment AS BIGINT) AS n_treatment, CAST(n_dropped AS BIGINT) AS n_dropped,
       mean_control, mean_treatment, t, df, p_value FROM pt
""")

LINEARIZED_LIKES_AS_WRITTEN_SQL = f"""
WITH lu AS ({units_sql(arms="0, 1, 2, 3")}),
c AS (SELECT CASE WHEN v0 = 0 THEN NULL ELSE CAST(l0 AS DOUBLE) / v0 END AS c0,
             CASE WHEN v0 = 0 THEN NULL ELSE CAST(l1 AS DOUBLE) / v0 END AS c1
      FROM (SELECT sum(likes) FILTER (WHERE exp_group = 0) AS l0,
                   sum(likes) FILTER (WHERE exp_group = 1) AS l1,
                   sum(views) FILTER (WHERE exp_group = 0) AS v0 FROM lu)),
x AS (SELECT lu.*, CASE WHEN exp_group IN (0, 3) THEN c.c0 ELSE c.c1 END AS used_ctr FROM lu, c)
SELECT exp_group, user_id, CAST(likes AS BIGINT) AS likes, CAST(views AS BIGINT) AS views,
       used_ctr, likes - used_ctr * views AS lin_likes FROM x
"""

CTR_HISTOGRAM_BY_ARM_SQL = f"""
WITH u AS ({units_sql()}),
bnd AS (SELECT min(ctr) AS lo, max(ctr) AS hi FROM u),
x AS (SELECT u.exp_group, bnd.lo, (bnd.hi - bnd.lo) / 30 AS w,
             CASE WHEN bnd.hi = bnd.lo THEN 1
                  ELSE least(CAST(floor((u.ctr - bnd.lo) / ((bnd.hi - bnd.lo) / 30)) AS INTEGER) + 1, 30)
             END AS bin
      FROM u, bnd WHERE u.ctr IS NOT NULL)
SELECT exp_group, bin, lo + (bin - 1) * w AS bin_low, lo + bin * w AS bin_high,
       CAST(count(*) AS BIGINT) AS users
FROM x GROUP BY exp_group, bin, lo, w
"""
