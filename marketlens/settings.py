"""Run settings shared by every job of one warehouse refresh.

Every date-dependent rule (ages, tenure, recency, churn) is measured against
one fixed ``as_of`` date, and every table written in a run carries the same
``run_ts`` lineage stamp, so two runs with equal settings produce equal tables.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

DEFAULT_AS_OF = dt.date(2025, 1, 1)
DEFAULT_RUN_TS = dt.datetime(2025, 1, 1, 0, 0, 0, tzinfo=dt.timezone.utc)


@dataclass(frozen=True)
class RunSettings:
    """Parameters of one refresh.

    as_of: the day recency, age and tenure are measured to.
    run_ts: the lineage stamp written into staged_at, cleaned_at and created_at.
    spend_percentiles: the two percentiles that split customers into
        low / medium / high spenders and occasional / regular / frequent buyers.
    recency_days: upper limits (inclusive) of the Active, Cooling and At Risk bands.
    discount_edges: upper limits (inclusive) of the 1-10%, 11-20% and 21-30% bands.
    hold_back_deliveries: whether a day's sales with unusually many defects stay out of clean sales.
    """

    as_of: dt.date = DEFAULT_AS_OF
    run_ts: dt.datetime = DEFAULT_RUN_TS
    spend_percentiles: tuple[float, float] = (0.33, 0.67)
    recency_days: tuple[int, int, int] = (30, 90, 180)
    discount_edges: tuple[float, float, float] = (0.10, 0.20, 0.30)
    hold_back_deliveries: bool = False

    def with_as_of(self, as_of: dt.date) -> "RunSettings":
        return replace(self, as_of=as_of)


DEFAULT_SETTINGS = RunSettings()
