"""Map the condition names used in reports to their columns in each source system."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitally.functions.columns import require_columns
from epitally.functions.condition_names import parse_conditions
from epitally.functions.parsing import strip
from epitally.joins import get_last_record_per_key

logger = logging.getLogger(__name__)

# The map describes columns, so it is collected to the driver to build a projection. No schema comes near this size.
MAX_MAPPED_NAMES = 100_000

_SOURCE_SYSTEMS = ("gold", "aurum")
_FRAGMENT_PREFIX = "(BD_MEDI:)?(CPRDAURUM_)?(CPRD_)?"


def normalise_map(entries: DataFrame) -> DataFrame:
    """Return one row per ``short_name``, with each system's column name fragment and cross-system matching key.

    Entries without a name are dropped. For duplicate names, the last entry is kept in full.
    """
    require_columns(
        entries, ["line_no", "paper_short_name", *_SOURCE_SYSTEMS], "the condition map"
    )
    named_entries = entries.withColumn(
        "short_name", strip(F.expr("paper_short_name"))
    ).filter("short_name <> ''")
    trimmed = get_last_record_per_key(
        named_entries, "short_name", _SOURCE_SYSTEMS
    ).withColumns({system: strip(F.expr(system)) for system in _SOURCE_SYSTEMS})
    fragment_exprs = (
        rf"nullif(regexp_replace({system}, r':[0-9]+\z', ''), '') AS {system}_fragment"
        for system in _SOURCE_SYSTEMS
    )
    unprefixed_exprs = {
        system: f"regexp_replace({system}_fragment, '^{_FRAGMENT_PREFIX}', '')"
        for system in _SOURCE_SYSTEMS
    }
    key_exprs = (
        f"nullif(upper(replace({expr}, '_', '')), '') AS {system}_key"
        for system, expr in unprefixed_exprs.items()
    )
    return trimmed.selectExpr("short_name", *fragment_exprs).selectExpr("*", *key_exprs)


def resolve_mapped_columns(
    columns: Sequence[str],
    entries: DataFrame,
    names: Sequence[str] | None = None,
    first_key_only: bool = False,
) -> dict[str, list[str]]:
    """Map each short name, or only those in ``names``, to its matching columns, preserving the order of ``columns``.

    A column may match either system's key, since an extract may use the other system's spelling. With
    ``first_key_only``, the Aurum key is used only as a fallback when the GOLD key matches nothing.
    """
    conditions = normalise_map(entries).select("short_name", "gold_key", "aurum_key")
    if names is not None:
        conditions = conditions.filter(F.expr("short_name").isin(*names))
    keys_by_name = {
        name: system_keys
        for name, *system_keys in conditions.take(MAX_MAPPED_NAMES + 1)
    }
    if len(keys_by_name) > MAX_MAPPED_NAMES:
        raise ValueError(
            f"the condition map names more than {MAX_MAPPED_NAMES} conditions"
        )
    if unknown := [name for name in names or () if name not in keys_by_name]:
        logger.warning("not in the condition map: %s", ", ".join(unknown))

    candidates = parse_conditions(columns)
    available_keys = {candidate.key for candidate in candidates}
    columns_by_name = {}
    for name in (
        sorted(keys_by_name)
        if names is None
        else [name for name in names if name in keys_by_name]
    ):
        matching_keys = [key for key in keys_by_name[name] if key in available_keys][
            : 1 if first_key_only else None
        ]
        columns_by_name[name] = [
            candidate.name for candidate in candidates if candidate.key in matching_keys
        ]
    if names is not None and (
        unmatched := [name for name, matched in columns_by_name.items() if not matched]
    ):
        logger.warning("no column of the extract records: %s", ", ".join(unmatched))
    n_selected = len({name for matched in columns_by_name.values() for name in matched})
    logger.info("selected %d of %d condition columns", n_selected, len(candidates))
    return columns_by_name
