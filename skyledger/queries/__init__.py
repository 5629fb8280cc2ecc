"""Predefined queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that write output also take ``store``, the output directory, which defaults to a new directory
under ``spark.checkpoint.dir``. Reusing a ``store`` resumes a stream or updates a load or layer,
but never overwrites a completed result or model. Queries never modify the data directory.
``sql/`` contains the reference DuckDB SQL for each exact query.
"""

from datetime import datetime

# End of the datasets' collection period. Queries use it as the current time unless ``as_of`` is passed.
AS_OF = datetime(2026, 3, 9, 18)
