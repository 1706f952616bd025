"""A catalog table loaded one month at a time and optimized for partition pruning and bucketed joins."""

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wagelens.sources import storage
from wagelens.sources.outputs import VersionedOutput

MONTH_COLUMN = "month_start"


class MonthlyTable:
    """A Parquet table partitioned by ``MONTH_COLUMN``, and bucketed and sorted by ``key``.

    Filtering by month scans only that partition, and joining or aggregating on the key does not
    shuffle the table. Each month is committed atomically as its own directory, without touching other
    partitions. Storage is the source of truth: opening the table registers it as ``name`` in any
    catalog, including a non-persistent one. ``buckets`` applies only to a new table and defaults to
    the session's shuffle partition count; aim for a few hundred megabytes per bucket per month.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str,
        schema: str,
        key: str,
        buckets: int | None = None,
    ) -> None:
        self._spark = spark
        self._name = name
        self._key = key
        self._location = storage.qualified_path(spark, location)
        self._output = VersionedOutput(spark, self._location)
        self._schema = StructType.fromDDL(schema)
        bucket_counts = [
            int(label.partition("-")[0]) for label, _ in self._output.published()
        ]
        self._buckets = (
            bucket_counts[0]
            if bucket_counts
            else buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        self._register(has_files=bool(bucket_counts))

    def months(self) -> dict[date, str]:
        """Return the current partition directory for each stored month, oldest month first."""
        partition_dirs = {
            date.fromisoformat(label.partition("-")[2]): path
            for label, path in self._output.published()
        }
        return dict(sorted(partition_dirs.items()))

    def read(self) -> DataFrame:
        """Read the table through the catalog."""
        return self._spark.table(self._name)

    def put(self, month: date, df: DataFrame) -> None:
        """Write or overwrite a month's partition, with one file per bucket."""
        # Spark only writes bucketed files to tables. Dropping an external staging table keeps its files.
        staging_table = f"{self._name}_{uuid.uuid4().hex}"
        writer = (
            df.to(self._schema)
            .repartition(self._buckets, self._key)
            .write.bucketBy(self._buckets, self._key)
        )
        with self._output.publish(f"{self._buckets}-{month}") as output_dir:
            writer.sortBy(self._key).saveAsTable(
                staging_table, "parquet", path=output_dir
            )
            self._spark.sql(f"DROP TABLE {staging_table}")
        self._attach({month: output_dir})

    def _register(self, has_files: bool) -> None:
        storage.make_folder(self._spark, self._location)
        self._spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self._name} ({self._schema.toDDL()}, {MONTH_COLUMN} date) USING parquet
            PARTITIONED BY ({MONTH_COLUMN}) CLUSTERED BY ({self._key}) SORTED BY ({self._key}) INTO {self._buckets} BUCKETS
            LOCATION {_quote_sql_string(self._location)}"""
        )
        metadata = {
            name: value
            for name, value, _ in self._spark.sql(
                f"DESCRIBE EXTENDED {self._name}"
            ).collect()
        }
        buckets = int(metadata.get("Num Buckets", 0))
        location_mismatch = (
            storage.qualified_path(self._spark, metadata.get("Location", "/"))
            != self._location
        )
        if location_mismatch or not buckets or (has_files and buckets != self._buckets):
            raise ValueError(
                f"the name {self._name} belongs to another table than that at {self._location}"
            )
        self._buckets = buckets
        self._attach(self.months())

    def _attach(self, partition_dirs: dict[date, str]) -> None:
        for month, path in partition_dirs.items():
            partition = f"PARTITION ({MONTH_COLUMN} = '{month}')"
            location = f"LOCATION {_quote_sql_string(path)}"
            self._spark.sql(
                f"ALTER TABLE {self._name} ADD IF NOT EXISTS {partition} {location}"
            )
            self._spark.sql(f"ALTER TABLE {self._name} {partition} SET {location}")


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
