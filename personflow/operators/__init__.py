"""DataFrame-to-DataFrame steps. Each works unchanged on batch and streaming
DataFrames, and none of them shuffles."""
from personflow.operators.guards import ON_ERROR_DROP, ON_ERROR_FAIL, select_valid
from personflow.operators.normalize import (
    BAD_NAME,
    MISSING_BIRTHDAY,
    analytics_person_columns,
    analytics_problem,
    cms_person_columns,
    cms_problem,
    derive_utc_date,
    normalize_analytics,
    normalize_cms,
    split_full_name,
    stringify_id,
    derive_age,
)
from personflow.operators.validate import validate_full_names

__all__ = [
    "BAD_NAME",
    "MISSING_BIRTHDAY",
    "ON_ERROR_DROP",
    "ON_ERROR_FAIL",
    "analytics_person_columns",
    "analytics_problem",
    "cms_person_columns",
    "cms_problem",
    "derive_utc_date",
    "normalize_analytics",
    "normalize_cms",
    "select_valid",
    "split_full_name",
    "stringify_id",
    "validate_full_names",
    "derive_age",
]
