"""Defaults shared by the named queries."""

from datetime import date

# Queries never read the system clock: date ranges derive from a run date, so runs are reproducible.
# This default applies when the caller passes none. The CLI passes the current date.
DEFAULT_RUN_DATE = date(2026, 7, 14)
