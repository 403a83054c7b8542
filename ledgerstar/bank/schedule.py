"""Default business dates for jobs and reports."""

from datetime import date, datetime, time

# The master tables are a snapshot as of the end of this day.
INITIAL_LOAD_DAY = date(2019, 3, 31)
MID_APRIL = date(2019, 4, 15)
END_OF_APRIL = date(2019, 4, 30)
MID_MAY = date(2019, 5, 15)
END_OF_MAY = date(2019, 5, 31)
MID_JUNE = date(2019, 6, 15)
REPORT_DAY = date(2019, 6, 30)

NIGHTLY_RUN = time(23)


def nightly_run_time(workday: date) -> datetime:
    """Return a workday's scheduled load time. Stamping rows with it makes reruns deterministic."""
    return datetime.combine(workday, NIGHTLY_RUN)
