"""Model expected click-through rate (CTR) by search position and find underperforming queries."""

from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import DataFrame

from tillwise.functions.numbers import finite_or_null
from tillwise.functions.sql import day, case_by_value
from tillwise.operators.relational import with_columns, aggregate_by
from tillwise.operators.search import QUERY_PAGE_KEYS

# Bucket positions on a log scale, since CTR drops fastest near the top of the results.
_NUM_POSITION_BUCKETS = 64
_POSITION_BUCKET_EXPR = (
    f"least(int(ln(position) * 12 + 0.5), {_NUM_POSITION_BUCKETS - 1})"
)
# Any other device maps to code 0.
_DEVICE_CODES = {"DESKTOP": "1", "MOBILE": "2", "TABLET": "3"}
_DEVICE_CODE_EXPR = case_by_value("device", _DEVICE_CODES, "0")
_PRIOR_CLICKS = 20
_VALID_ROW_FILTER = f"impressions > 0 AND clicks BETWEEN 0 AND impressions AND {finite_or_null('position')} >= 1"


@dataclass(frozen=True)
class ClickCurve:
    """A non-increasing CTR per position bucket, with a multiplier per device."""

    rates: tuple[float, ...]
    device_factors: tuple[float, ...]

    @classmethod
    def fit(cls, search_df: DataFrame) -> "ClickCurve":
        """Fit the curve on valid rows, aggregating them to at most 256 rows before collecting."""
        bucket_totals_df = aggregate_by(
            with_columns(
                search_df.filter(_VALID_ROW_FILTER),
                band=_POSITION_BUCKET_EXPR,
                device_no=_DEVICE_CODE_EXPR,
            ),
            ["band", "device_no"],
            clicks="sum(clicks)",
            impressions="sum(impressions)",
        )
        clicks, impressions = np.zeros(
            (2, _NUM_POSITION_BUCKETS, len(_DEVICE_CODES) + 1)
        )
        for (
            bucket,
            device_code,
            num_clicks,
            num_impressions,
        ) in bucket_totals_df.collect():
            clicks[bucket, device_code], impressions[bucket, device_code] = (
                num_clicks,
                num_impressions,
            )
        # Position distributions differ by device, so alternate between fitting the curve and the factors.
        device_factors = np.ones(len(_DEVICE_CODES) + 1)
        for _ in range(5):
            rates = _fit_isotonic_rates(
                clicks.sum(axis=1), impressions @ device_factors
            )
            device_factors = (clicks.sum(axis=0) + _PRIOR_CLICKS) / (
                rates @ impressions + _PRIOR_CLICKS
            )
        return cls(tuple(rates.tolist()), tuple(device_factors.tolist()))

    def probability(self) -> str:
        """Return a SQL expression for click probability from the ``position`` and ``device`` columns."""
        rates_sql, factors_sql = (
            ", ".join(f"{value}D" for value in values)
            for values in (self.rates, self.device_factors)
        )
        return f"least(array({rates_sql})[{_POSITION_BUCKET_EXPR}] * array({factors_sql})[{_DEVICE_CODE_EXPR}], 1D)"


def missed_clicks(search_df: DataFrame, test_start_date: date) -> DataFrame:
    """Compare actual and expected clicks per query and page from ``test_start_date`` onward.

    Expected clicks come from a curve fitted on earlier dates.
    """
    curve = ClickCurve.fit(search_df.filter(f"report_date < {day(test_start_date)}"))
    totals_df = aggregate_by(
        search_df.filter(
            f"report_date >= {day(test_start_date)} AND {_VALID_ROW_FILTER}"
        ),
        QUERY_PAGE_KEYS,
        impressions="sum(impressions)",
        clicks="sum(clicks)",
        expected_clicks=f"sum(impressions * {curve.probability()})",
    )
    return with_columns(totals_df, missed_clicks="expected_clicks - clicks")


def _fit_isotonic_rates(clicks: np.ndarray, exposure: np.ndarray) -> np.ndarray:
    """Fit non-increasing rates per bucket with isotonic regression (pool adjacent violators)."""
    observed_buckets = np.flatnonzero(exposure)
    if not observed_buckets.size:
        return np.zeros(_NUM_POSITION_BUCKETS)
    pools: list[np.ndarray] = []
    for bucket in observed_buckets:
        pool = np.array([clicks[bucket], exposure[bucket], 1])
        while pools and pool[0] / pool[1] > pools[-1][0] / pools[-1][1]:
            pool += pools.pop()
        pools.append(pool)
    pooled_clicks, pooled_exposure, pool_sizes = np.transpose(pools)
    rates = np.repeat(pooled_clicks / pooled_exposure, pool_sizes.astype(int))
    return np.interp(np.arange(_NUM_POSITION_BUCKETS), observed_buckets, rates)
