"""Business parameters shared by the jobs.

Every threshold a job depends on lives here so a caller can change it in one place and
pass a modified copy (``dataclasses.replace``) to any job.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class Settings:
    """Run date and business rules of one chain."""

    as_of: dt.date = dt.date(2026, 6, 28)
    # (year_id, quarter_id) pairs whose products are in season on the run date
    active_seasons: tuple[tuple[int, str], ...] = ((2026, "2"), (2026, "3"))
    # only this brand is planned and reported
    brand: str = "Main line"
    min_year: int = 2015
    # org codes of the central (allocating) warehouse and the returns warehouse
    central_warehouse: str = "WH01"
    returns_warehouse: str = "WH02"
    # a line is full-price when paid ÷ list is at least this rate
    full_price_rate: str = "0.86"
    # best sellers make up this share of a store's recent amount
    best_seller_share: str = "0.7"
    best_seller_days: int = 14
    # store rating: ratio above good_ratio rates 1, below poor_ratio rates -1
    good_ratio: float = 0.9
    poor_ratio: float = 0.8
    # size runs: n adjacent stocked sizes must equal one of the accepted runs
    size_run_length: int = 3
    size_runs: tuple[tuple[str, ...], ...] = (("S", "M", "L"), ("M", "L", "XL"))
    northern_size_runs: tuple[tuple[str, ...], ...] = (("M", "L", "XL"), ("L", "XL", "XXL"))
    northern_regions: tuple[str, ...] = ("R1", "R2")
    # quantity cap per replenishment order line
    order_line_cap: int = 5
    excluded_products: tuple[int, ...] = ()
    in_transit_days: int = 14
    # interquartile fence width for turnover outliers
    iqr_k: float = 3.0
    # rank error bound of approximate quartiles is n / this accuracy
    quantile_accuracy: int = 9999
    # pace slopes per season as ((year_id, quarter_id), (ceiling, floor)); others use the default pair
    pace_slopes: tuple[tuple[tuple[int, str], tuple[float, float]], ...] = ()
    default_pace_slope: tuple[float, float] = (0.010, 0.004)
    readiness_categories: tuple[str, ...] = (
        "replenish_data",
        "replenish_model",
        "allot_model",
        "target_inventory",
    )
    holidays: tuple[dt.date, ...] = (dt.date(2026, 6, 19), dt.date(2026, 6, 20), dt.date(2026, 6, 21))

    @property
    def decision_date(self) -> dt.date:
        """Decisions taken on the run date apply to the next day."""
        return self.as_of + dt.timedelta(days=1)

    @property
    def week_start(self) -> dt.date:
        """Monday of the run date's ISO week."""
        return self.as_of - dt.timedelta(days=self.as_of.weekday())

    @property
    def month_start(self) -> dt.date:
        return self.as_of.replace(day=1)


DEFAULT = Settings()
