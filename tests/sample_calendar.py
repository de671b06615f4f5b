"""As-of dates for the sample tables and the SQL statements."""

from datetime import date, datetime

from martloom.run_calendar import Calendar

SAMPLE_CALENDAR = Calendar(
    report_time=datetime(2024, 12, 20, 12),
    landing_time=datetime(2025, 1, 20),
    sources_day=date(2025, 3, 1),
    earlier_ad_loads=(datetime(2024, 5, 1), datetime(2024, 9, 1)),
    snapshot_times=(
        datetime(2024, 4, 1),
        datetime(2024, 7, 1),
        datetime(2024, 10, 1),
        datetime(2025, 1, 1),
    ),
    read_back_times=(datetime(2024, 3, 1), datetime(2024, 6, 1), datetime(2024, 12, 1)),
    comparison_time=datetime(2024, 7, 1),
)
