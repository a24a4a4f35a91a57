"""Default values for job parameters."""

from datetime import date

# Reports never read the system clock, so reruns are deterministic. Scheduled
# runs pass their own business date; the CLI defaults to today's date.
AS_OF = date(2024, 5, 20)
