"""Study parameters and crop calendar constants."""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import date

JULY = 7

# First and last month of the growing season.
SEASON_MONTHS = (5, 9)


@dataclass(frozen=True)
class Study:
    """Parameters that select the observations and yield records a job processes.

    Attributes:
        start: UTC start date for imagery and weather data (inclusive).
        end: UTC end date (exclusive).
        half_width: Half-width, in degrees, of the bounding box averaged for each site.
        cloud_limit: Exclusive upper bound on an optical scene's cloud cover, in percent.
        first_yield_year: First harvest year joined to sites.
        last_yield_year: Last harvest year joined to sites.
        crop: Crop to select yields for, as spelled in the harvest statistics.
        statistic: Statistic category to use as the yield.
        unit: Unit of that statistic.
    """

    start: date = date(2015, 4, 1)
    end: date = date(2024, 10, 1)
    half_width: float = 0.03
    cloud_limit: float = 50.0
    first_yield_year: int = 2015
    last_yield_year: int = 2023
    crop: str = "CORN"
    statistic: str = "YIELD"
    unit: str = "BU / ACRE"

    def __post_init__(self) -> None:
        if self.start >= self.end:
            raise ValueError(
                f"The period must start before it ends, got {self.start} to {self.end}"
            )
        if not 0 < self.half_width < math.inf:
            raise ValueError(
                f"The half-width must be a positive number of degrees, got {self.half_width}"
            )
        if not self.cloud_limit > 0:
            raise ValueError(f"The cloud limit must be above 0, got {self.cloud_limit}")
        if self.first_yield_year > self.last_yield_year:
            raise ValueError("The first yield year must not come after the last")


DEFAULT_STUDY = Study()
