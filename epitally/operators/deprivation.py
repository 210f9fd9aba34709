"""Join deprivation scores from lookup tables keyed by patient or practice."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitally.functions.columns import has_column, is_string_column, require_columns
from epitally.joins import join_by_id, join_lookup, get_last_record_per_key
from epitally.operators.practice_moves import PRACTICE_PREFIX


def link_deprivation(cohort: DataFrame, lookups: Sequence[DataFrame]) -> DataFrame:
    """Add ``imd_patid`` from the lookups keyed by ``patid``, and ``imd_pracid`` from those keyed by ``pracid``.

    Each lookup needs a join key, the score ``imd`` and the read order ``line_no``. Lookups are deduplicated to the last
    record per key, with later lookups taking precedence, so the join never duplicates rows. Unmatched rows get null.
    """
    lookups_by_key: dict[str, list[DataFrame]] = {"patid": [], "pracid": []}
    for lookup in lookups:
        join_key = next(
            (key for key in lookups_by_key if has_column(lookup, key)), None
        )
        if join_key is None:
            raise ValueError(
                f"a deprivation lookup must be keyed by patid or pracid, but has only {lookup.columns}"
            )
        require_columns(lookup, ["line_no", "imd"], "a deprivation lookup")
        lookups_by_key[join_key].append(lookup)

    if lookups_by_key["patid"]:
        cohort = _link_patients(
            cohort, _merge_lookups(lookups_by_key["patid"], "patid")
        )
    if lookups_by_key["pracid"]:
        cohort = _link_practices(
            cohort, _merge_lookups(lookups_by_key["pracid"], "pracid")
        )
    return cohort


def _merge_lookups(lookups: Sequence[DataFrame], join_key: str) -> DataFrame:
    deduplicated = [
        get_last_record_per_key(lookup, join_key, ["imd"]) for lookup in lookups
    ]
    if len(deduplicated) == 1:
        return deduplicated[0]
    ranked = (
        df.selectExpr(
            f"string({join_key}) AS {join_key}",
            "string(imd) AS imd",
            f"{priority} AS line_no",
        )
        for priority, df in enumerate(deduplicated)
    )
    return get_last_record_per_key(
        reduce(DataFrame.unionByName, ranked), join_key, ["imd"]
    )


def _link_patients(cohort: DataFrame, scores: DataFrame) -> DataFrame:
    """Join patient-level scores. The lookup grows with the cohort, so both sides are shuffled by ID."""
    require_columns(cohort, ["patient_id"], "the cohort")
    cast_to_string = is_string_column(cohort, "patient_id") or is_string_column(
        scores, "patid"
    )
    join_keys = (
        F.col(name).cast("string") if cast_to_string else F.col(name)
        for name in ("patient_id", "_patid")
    )
    return join_by_id(cohort, scores.toDF("_patid", "imd_patid"), *join_keys).drop(
        "_patid"
    )


def _link_practices(cohort: DataFrame, scores: DataFrame) -> DataFrame:
    """Join practice-level scores, keeping only letters, digits and underscores as the files have stray characters."""
    require_columns(cohort, ["practice_id"], "the cohort")
    cleaned = scores.selectExpr(
        f"'{PRACTICE_PREFIX}' || pracid AS practice_id",
        r"regexp_replace(imd, r'[^\p{L}\p{N}_]', '') AS imd_pracid",
    )
    return join_lookup(cohort, cleaned, ["practice_id"])
