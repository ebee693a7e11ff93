"""Named jobs over a folder of person tables.

Each job takes ``(spark, tables_dir)``, reads the tables it needs from
``<tables_dir>/<name>.parquet`` and returns a DataFrame. Jobs that need a
"today" use :data:`SAMPLE_AS_OF` by default: the person tables hold messages
produced up to the end of June 2026, so ages are counted to 2026-07-01.

Where a job's result can be stated in plain SQL, the module also holds that
SQL (DuckDB dialect, tables registered as views under their names) as a
constant named for what it computes; the tests compare the two.
"""

from personflow.catalog.common import SAMPLE_AS_OF

__all__ = ["SAMPLE_AS_OF"]
