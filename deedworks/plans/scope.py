"""Location and date settings for reports. Reports take a ``Scope`` and default to ``DEFAULT_SCOPE``."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class Scope:
    """Report settings. Override defaults by keyword, e.g. ``Scope(town="LEEDS", year=2019)``."""

    town: str = "LONDON"
    # Districts outside London that the register incorrectly lists under London.
    misfiled_districts: Sequence[str] = (
        "CITY OF BRISTOL",
        "EPPING FOREST",
        "MALVERN HILLS",
        "RHONDDA CYNON TAFF",
        "THURROCK",
    )
    # Year covered by the district report.
    year: int = 2023

    # Whether maps use the generated national grid instead of the input ``grid_squares``.
    national_grid: bool = False
    # Year range covered by maps, and years whose register data stops before year end.
    first_year: int = 1995
    last_year: int = 2024
    unfinished_years: Sequence[int] = (2024,)
    first_test_year: int = 2000

    # Start date of the recent sales series and end date of the interest rate series.
    since: date = date(2020, 1, 1)
    rates_until: date = date(2024, 7, 1)

    # The weeks in which the two stages of the transfer-tax holiday ended.
    tax_deadline_weeks: Sequence[date] = (date(2021, 6, 28), date(2021, 9, 27))
    # Recent market phases as (name, start date, end date). Phases may overlap.
    market_phases: Sequence[tuple[str, date, date]] = (
        ("slump", date(2020, 1, 1), date(2020, 5, 1)),
        ("recovery", date(2020, 4, 1), date(2021, 4, 8)),
        ("decline", date(2021, 2, 1), date(2024, 7, 1)),
    )

    @property
    def years(self) -> range:
        return range(self.first_year, self.last_year + 1)


DEFAULT_SCOPE = Scope()
