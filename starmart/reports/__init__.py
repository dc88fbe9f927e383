"""Sales, finance and customer reports over a star schema, stored or derived from the source."""

from datetime import date

# Default reporting period: the first business day and the as-of date.
FIRST_DAY = date(2021, 1, 1)
REPORT_DAY = date(2025, 12, 31)
