"""Default parameters shared by the jobs.

The event tables cover 2022-02-26 to 2022-03-28.  The daily jobs run the
morning after the last full day, so ``DEFAULT_AS_OF`` is midnight of
2022-03-29; every job also takes ``as_of`` (or a day) explicitly.
"""

from __future__ import annotations

import datetime as dt

DEFAULT_AS_OF = dt.datetime(2022, 3, 29, 0, 0, 0)

# A/B test period and arms analysed by the experiment jobs.
AB_FIRST_DAY = dt.date(2022, 3, 15)
AB_LAST_DAY = dt.date(2022, 3, 21)
AB_CONTROL = 1
AB_TREATMENT = 2
# (control, treatment) pairs compared with linearized likes.
LINEARIZED_PAIRS = ((1, 2), (0, 3))

# A/A split check period and arms.
AA_FIRST_DAY = dt.date(2022, 3, 8)
AA_LAST_DAY = dt.date(2022, 3, 14)
AA_ARMS = (2, 3)

# Days that are read from the stored feed table by default.
STORED_FIRST_DAY = dt.date(2022, 3, 21)
STORED_LAST_DAY = dt.date(2022, 3, 27)

# Alert rules: sigma band (a, n) and interquartile band (a, n).
SIGMA_A, SIGMA_N = 3.0, 9
IQR_A, IQR_N = 4.0, 6
SIGMA_METRICS = ("users_feed", "views", "likes")
IQR_METRICS = ("ctr", "users_messenger", "messages")
ALERT_METRICS = SIGMA_METRICS + IQR_METRICS

# Age band edges and labels of the daily summary: age < edge gets the label.
# The labels are one year off their edges (18 falls in '19-24'), as the
# summary table has always been loaded.
AGE_EDGES = (18, 24, 34, 44, 54)
AGE_LABELS = ("0 - 18", "19-24", "25-34", "35-44", "45-54", "55+")

DEFAULT_SEED = 20220315


def previous_day(as_of: dt.datetime) -> dt.date:
    """The calendar day before ``as_of``'s date (the day a daily job reports)."""
    return as_of.date() - dt.timedelta(days=1)
