"""Incremental counts for a cohort that arrives in separate deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitally.design import RateDesign, Strata
from epitally.functions.columns import column
from epitally.operators.counting import sum_partial_counts, count_cases
from epitally.sources.folders import claim_folder
from epitally.sources.parts import PARTITION_COLUMN, PartitionedTable
from epitally.sources.tables import fingerprint, write_parquet


class DeliveryCounts:
    """Additive counts partitioned by delivery, so reloading a delivery overwrites only its own partition.

    A delivery is all rows that share a value in ``delivery_col``; null and the empty string are ordinary values.
    A load never rescans earlier deliveries, and neither reads nor rewrites their counts.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        design: RateDesign,
        delivery_col: str,
        by: tuple[str, ...] = (),
    ) -> None:
        self.table = PartitionedTable(spark, root)
        self._design = design
        self._delivery = delivery_col
        self._strata = Strata.of_columns(delivery_col, *by, as_given=True)
        claim_folder(spark, root, fingerprint(design, self._strata))

    def load(self, df: DataFrame) -> None:
        """Atomically load one or more complete deliveries in a single scan."""
        counts_df = count_cases(df, self._design, self._strata)
        partitioned_df = counts_df.withColumn(
            PARTITION_COLUMN, F.md5(F.to_json(F.struct(column(self._delivery))))
        ).hint("rebalance", PARTITION_COLUMN)
        self.table.load(
            self.table.latest(),
            counts_df.schema,
            lambda path: write_parquet(partitioned_df, path, [PARTITION_COLUMN]),
        )

    def totals(self) -> DataFrame:
        """Sum the counts across all loaded deliveries. Equivalent to running ``count_cases`` on the full cohort."""
        return sum_partial_counts(
            self.table.read(self.table.require_latest()).drop(self._delivery)
        )
