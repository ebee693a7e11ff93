"""Shared settings of the catalog jobs."""

from __future__ import annotations

import datetime as dt

# The date the person tables are read against: they hold messages produced
# from 2026-03-01 to 2026-06-30 UTC.
SAMPLE_AS_OF = dt.date(2026, 7, 1)

# Seed of the synthetic-data jobs; any other seed gives other rows.
SAMPLE_SEED = 42
