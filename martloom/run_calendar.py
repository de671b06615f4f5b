"""Default run dates for jobs whose options do not specify them.

Defaults derive from the current time. Pin a calendar to replay a past run without passing the same dates to every job.
"""

from dataclasses import dataclass
from datetime import date, datetime, timedelta
from typing import ClassVar

from martloom.functions.times import utc_now


@dataclass(frozen=True)
class Calendar:
    # As-of time for marts and reports.
    report_time: datetime
    # Load time for pending messages appended to the raw tables.
    landing_time: datetime
    # Run date for a build from the change log and the API responses.
    sources_day: date
    # Earlier ad table loads to catch up on before the current load.
    earlier_ad_loads: tuple[datetime, ...]
    # Customer snapshot times, and the as-of times for point-in-time reads of the history.
    snapshot_times: tuple[datetime, ...]
    read_back_times: tuple[datetime, ...]
    # Baseline time for value tier comparisons.
    comparison_time: datetime

    _pinned: ClassVar["Calendar | None"] = None

    @property
    def report_day(self) -> date:
        return self.report_time.date()

    @classmethod
    def as_of(cls, run_time: datetime) -> "Calendar":
        """Create a calendar for a single run at ``run_time``, with a comparison baseline 26 weeks earlier."""
        return cls(
            run_time,
            run_time,
            run_time.date(),
            (),
            (run_time,),
            (run_time,),
            run_time - timedelta(weeks=26),
        )

    @classmethod
    def current(cls) -> "Calendar":
        return cls._pinned or cls.as_of(utc_now())

    @classmethod
    def pin(cls, calendar: "Calendar | None") -> None:
        """Set the calendar for all jobs in this process. Pass None to revert to the current time."""
        cls._pinned = calendar
