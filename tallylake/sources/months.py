"""Tables partitioned by month, with one ``month=yyyy-MM`` directory per partition."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession

from tallylake.functions.periods import MonthRange
from tallylake.functions.sql import with_columns, named_columns
from tallylake.operators.skew import SALT_COLUMN
from tallylake.operators.spans import is_backfill, with_month_salt
from tallylake.storage import list_names


def _format_month(month: date) -> str:
    return month.isoformat()[:7]


class MonthlyTable:
    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def folder(self, month: date) -> str:
        return f"{self.path}/month={_format_month(month)}"

    def replace(
        self, df: DataFrame, months: MonthRange, gathered: bool = False
    ) -> None:
        """Overwrite the partitions for the given months with ``df``, leaving all other partitions untouched.

        The old files stay readable until the new ones are complete. Dynamic partition overwrite only replaces
        partitions that receive rows, so empty months are then overwritten with an empty file. Set ``gathered`` to
        skip repartitioning when ``df`` is already partitioned by month, as it is after ``join_within_months``.
        """
        in_range_df = df.filter(
            f"month BETWEEN DATE '{months.first}' AND DATE '{months.last}'"
        )
        if is_backfill(months) and not gathered:
            # Repartition so that not every task writes a file to every month. Salting keeps several tasks per month.
            in_range_df = (
                with_month_salt(in_range_df, df.columns, months)
                .repartition("month", SALT_COLUMN)
                .drop(SALT_COLUMN)
            )
        observation = Observation()
        output_df = with_columns(in_range_df, month="left(cast(month AS string), 7)")
        writer = output_df.observe(
            observation, *named_columns(months="collect_set(month)")
        ).write.mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(
            self.path, compression="zstd"
        )
        written_months = observation.get["months"]
        for month in months:
            if _format_month(month) not in written_months:
                df.filter("false").drop("month").write.mode("overwrite").parquet(
                    self.folder(month)
                )

    def stored(self, months: MonthRange) -> list[date]:
        """Return the months in the range that have a partition, including empty ones."""
        names = set(list_names(self.spark, self.path))
        return [month for month in months if f"month={_format_month(month)}" in names]

    def read(self, months: MonthRange) -> DataFrame:
        """Read only the partitions for the given months. Columns added later are null in older partitions."""
        partition_paths = [self.folder(month) for month in self.stored(months)]
        if not partition_paths:
            raise FileNotFoundError(
                f"{self.path} has no month from {_format_month(months.first)} to {_format_month(months.last)}"
            )
        reader = self.spark.read.options(
            basePath=self.path, mergeSchema=len(partition_paths) > 1
        )
        return reader.parquet(*partition_paths).selectExpr(
            "cast(month AS date) AS month", "* EXCEPT (month)"
        )
