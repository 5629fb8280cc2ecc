"""SQL catalog registration of the staging table and analytics views, for dashboards and ad-hoc queries."""

import hashlib
import re
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_distinct, lit

from skyledger import schemas
from skyledger.functions.text import sql_string_literal
from skyledger.functions.times import NOW_SQL, timestamp_literal_sql
from skyledger.operators.views import DAILY_MEASURES, ROLLING_MEASURES, ROLLING_PERIOD
from skyledger.sources import files

# The staging partition that backs the SQL table. It contains the date partition directories and,
# alongside them, any files written by SQL inserts.
SCOPE = "served"


def _to_select_list(measures: dict[str, str]) -> str:
    return ", ".join(f"{expression} AS {name}" for name, expression in measures.items())


def refresh_tables_at(spark: SparkSession, location: str) -> None:
    """Refresh every catalog table registered for ``location`` so that queries see the files changed by a load."""
    for namespace in files.list_children(spark, f"{location}.catalog"):
        if spark.catalog.tableExists(table := f"{namespace}.window_metrics"):
            spark.catalog.refreshTable(table)


class Catalog:
    """Manages the ``<name>_staging`` and ``<name>_analytics`` namespaces for the staging table at ``location``.

    If ``name`` is omitted, it is derived from the location so that multiple tables can share a session.
    """

    def __init__(self, spark: SparkSession, location: str, name: str | None = None):
        self._spark = spark
        self._location = files.qualify_path(spark, location)
        name = (
            name
            or f"flights_{hashlib.sha256(self._location.encode()).hexdigest()[:12]}"
        )
        if not re.fullmatch(r"[a-z][a-z0-9_]*", name):
            raise ValueError(f"{name!r} is not a plain lower-case SQL name")
        self.staging = f"{name}_staging"
        self.analytics = f"{name}_analytics"
        self.window_metrics = f"{self.staging}.window_metrics"
        self.country_daily_summary = f"{self.analytics}.country_daily_summary"
        self.rolling_24h_activity = f"{self.analytics}.rolling_24h_activity"

    def set_up(self, as_of: datetime | None = None) -> None:
        """Create the namespaces and table if missing, and replace the views. ``as_of`` defaults to query time."""
        for namespace in (self.staging, self.analytics):
            namespace_location = sql_string_literal(
                f"{self._location}.catalog/{namespace}"
            )
            self._spark.sql(
                f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION {namespace_location}"
            )
        self._create_table()
        self._replace_views(timestamp_literal_sql(as_of) if as_of else NOW_SQL)
        self._spark.catalog.refreshTable(self.window_metrics)

    def read(self, name: str) -> DataFrame:
        """Read a table or view and lowercase its column names."""
        df = self._spark.table(name)
        return df.toDF(*(column.lower() for column in df.columns))

    def inventory(self) -> DataFrame:
        """Query the table and each view by name, and return one row per object with its row, country and flight counts."""
        objects = (
            (self.window_metrics, "staging", "table", "total_flights"),
            (self.country_daily_summary, "analytics", "view", "total_flights"),
            (self.rolling_24h_activity, "analytics", "view", "flights_last_24h"),
        )
        summaries = (
            self.read(name).select(
                lit(name.rpartition(".")[2]).alias("object_name"),
                lit(layer).alias("layer"),
                lit(kind).alias("object_kind"),
                count("*").alias("row_count"),
                count_distinct("origin_country").alias("countries"),
                coalesce(F.sum(flights_column), lit(0)).alias("flights"),
            )
            for name, layer, kind, flights_column in objects
        )
        return reduce(DataFrame.union, summaries)

    def _create_table(self) -> None:
        location = sql_string_literal(self._location)
        self._spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {self.window_metrics} (
                {schemas.WINDOW_METRICS.toDDL()},
                load_time TIMESTAMP_NTZ DEFAULT {NOW_SQL}
            )
            USING parquet
            OPTIONS (recursiveFileLookup true)
            LOCATION {sql_string_literal(f"{self._location}/scope={SCOPE}")}
            TBLPROPERTIES ('skyledger.location' = {location})
        """)
        location_property = self._spark.sql(
            f"SHOW TBLPROPERTIES {self.window_metrics} ('skyledger.location')"
        ).first()
        if location_property["value"] != self._location:
            raise ValueError(
                f"{self.window_metrics} already names a table other than {self._location}"
            )

    def _replace_views(self, now_sql: str) -> None:
        # Derive a loaded row's date from its file path so that date filters can prune whole files.
        partition_date = "try_cast(regexp_extract(_metadata.file_path, '/flight_date=([^/]*)/[^/]*$') AS DATE)"
        select_body = f"{', '.join(schemas.STAGING.names)} FROM {self.window_metrics}"
        source_subquery = f"""(
            SELECT {partition_date} AS flight_date, {select_body} WHERE {partition_date} IS NOT NULL
            UNION ALL
            SELECT DATE(window_start), {select_body} WHERE {partition_date} IS NULL
        )"""
        self._spark.sql(f"""
            CREATE OR REPLACE VIEW {self.country_daily_summary} AS
            SELECT *, rank() OVER (PARTITION BY flight_date ORDER BY total_flights DESC) AS rank_by_volume
            FROM (
                SELECT flight_date, origin_country, {_to_select_list(DAILY_MEASURES)}
                FROM {source_subquery}
                GROUP BY flight_date, origin_country
            )
        """)
        cutoff = f"{now_sql} - INTERVAL {ROLLING_PERIOD.total_seconds():.0f} SECONDS"
        self._spark.sql(f"""
            CREATE OR REPLACE VIEW {self.rolling_24h_activity} AS
            SELECT origin_country, {_to_select_list(ROLLING_MEASURES)}
            FROM {source_subquery}
            WHERE flight_date >= DATE({cutoff}) AND window_start >= {cutoff}
            GROUP BY origin_country
        """)
