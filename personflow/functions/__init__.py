"""Column expressions: built-in Spark functions only, so every step stays in
the JVM and inside whole-stage code generation where Spark supports it."""

from personflow.functions.dates import as_date_column, completed_years, utc_date
from personflow.functions.ids import id_text
from personflow.functions.names import (
    first_name,
    is_convertible_name,
    last_name,
    name_problem,
)

__all__ = [
    "as_date_column",
    "completed_years",
    "utc_date",
    "id_text",
    "first_name",
    "last_name",
    "is_convertible_name",
    "name_problem",
]
