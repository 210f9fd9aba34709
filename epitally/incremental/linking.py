"""A cohort bucketed by patient ID, so that new batches of external records can be linked without reshuffling it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from epitally.functions.columns import column
from epitally.joins import ID_KEY, with_id_key
from epitally.operators.deprivation import link_deprivation
from epitally.operators.record_link import LinkKeys, link_records, repeated_ids
from epitally.sources.keyed import BucketedTable, estimate_bucket_count


class LinkableCohort:
    """A bucketed cohort table. Duplicate IDs are allowed, and rows with a null ID are distributed across buckets."""

    def __init__(
        self, spark: SparkSession, root: str, keys: LinkKeys = LinkKeys()
    ) -> None:
        self.table = BucketedTable(spark, root, ID_KEY)
        self._keys = keys

    def store(self, cohort: DataFrame, n_buckets: int | None = None) -> None:
        """Overwrite the stored cohort. This is the only step that shuffles its rows."""
        n_buckets = n_buckets or estimate_bucket_count(cohort)
        self.table.store(with_id_key(cohort, self._keys.cohort, n_buckets), n_buckets)

    def linked(
        self, records: DataFrame | None = None, deprivation: Sequence[DataFrame] = ()
    ) -> DataFrame:
        """Return the cohort joined to records (``link_records``) and deprivation scores (``link_deprivation``)."""
        cohort = self.table.bucketed()
        if records is not None:
            patient_id = column(self._keys.cohort)
            duplicate_counts = (
                cohort.groupBy(ID_KEY, patient_id).count().filter("count > 1")
            )
            duplicate_ids = duplicate_counts.selectExpr(
                "*", "explode(array(1, 2))"
            ).select(patient_id)
            cohort = link_records(
                cohort,
                records,
                self._keys,
                repeated_ids(duplicate_ids, records, self._keys),
            )
        return link_deprivation(cohort, deprivation).drop(ID_KEY)
