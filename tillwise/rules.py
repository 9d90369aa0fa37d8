"""Thresholds and row limits for flags, rankings and recommendations."""

from dataclasses import dataclass
from datetime import date

# Results never depend on the system clock. The run date defaults to the feed export date or the
# subsequent fetch date; the CLI passes today's date.
EXPORT_DATE = date(2025, 10, 1)
FETCH_DATE = date(2025, 10, 2)


@dataclass(frozen=True)
class Rules:
    """Business rules. Amounts are in each store's own currency and rates are fractions."""

    # Paid search
    high_spend_floor: float = 50
    min_conversions: float = 1
    break_even_roas: float = 1
    content_roas: float = 2
    budget_cut: float = 0.20
    budget_raise_cap: float = 0.25

    # Landing pages
    busy_page_traffic: int = 100
    low_cart_rate: float = 0.02
    broken_cart_rate: float = 0.01

    # Organic search
    low_ctr: float = 0.02
    high_impressions: int = 500
    weekly_high_impressions: int = 50
    best_near_position: float = 4
    worst_near_position: float = 20

    # Comparison tolerances
    flat_band: float = 0.005
    revenue_tolerance: float = 1

    # Per-store row limits for the weekly report
    weekly_rows: int = 8
    budget_rows: int = 10
    gap_rows: int = 10

    # Per-store row limits for the diagnosis
    diagnosis_channel_rows: int = 20
    diagnosis_flagged_rows: int = 10
    diagnosis_keyword_rows: int = 15

    # Per-store row limits for the dashboard
    dashboard_rows: int = 8
    dashboard_low_ctr_rows: int = 10
    dashboard_rank_rows: int = 12

    # Maximum display label lengths before truncation
    campaign_label: int = 36
    ad_group_label: int = 30
    search_page_label: int = 68
    action_page_label: int = 72
    weak_page_label: int = 86


DEFAULT_RULES = Rules()
