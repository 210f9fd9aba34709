"""Parse and harmonise condition column names across source systems.

Exports use names like ``BD_MEDI:CPRD_HAY_FEVER:3``: a marker, the source system, the condition and a slot number. The
same column is ``bd_medi__cprd_hay_fever__3`` in Parquet extracts and ``bd_hay_fever`` in a processed cohort.
"""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import lru_cache

CONDITION_PREFIX = "bd_"

# Prefixes of the 0/1 flag columns exported alongside the date columns. No analysis uses these flags.
_FLAG_PREFIXES = ("B_MEDI:", "B.", "b_medi__")

_NAME_PATTERNS = (
    re.compile(
        r"(?P<marker>BD_MEDI:)(?P<system>CPRDAURUM_|CPRD_|)(?P<body>.*?)(?::[0-9]+)?",
        re.DOTALL,
    ),
    re.compile(
        r"(?P<marker>bd_medi__)(?P<system>cprdaurum_|cprd_|)(?P<body>.*?)(?:__[0-9]+)?",
        re.DOTALL,
    ),
    re.compile(r"(?P<marker>BD_|bd_)(?P<system>)(?P<body>.*)", re.DOTALL),
)

# Prefer the older system's condition names because they include word separators.
_NAMING_PREFERENCE = ("cprd_", "", "cprdaurum_")


@dataclass(frozen=True)
class ConditionColumn:
    """A parsed condition column name."""

    name: str
    marker: str
    system: str
    body: str

    @property
    def stem(self) -> str:
        """The column name without its slot suffix."""
        return self.marker + self.system + self.body

    @property
    def key(self) -> str:
        """The normalised key shared by all name variants of a condition."""
        return _normalise_name(self.body)

    @property
    def is_harmonised(self) -> bool:
        """Whether the name uses the cohort naming convention rather than the raw export one."""
        return self.marker.lower() == CONDITION_PREFIX


@lru_cache(maxsize=1 << 16)
def parse_condition(name: str) -> ConditionColumn | None:
    """Parse a condition column name, returning None for any other column."""
    for pattern in _NAME_PATTERNS:
        if match := pattern.fullmatch(name):
            return ConditionColumn(name, **match.groupdict())
    return None


def parse_conditions(names: Iterable[str]) -> list[ConditionColumn]:
    """Parse condition column names in order, skipping other columns."""
    return [parsed for name in names if (parsed := parse_condition(name))]


def is_flag(name: str) -> bool:
    """Return whether the column is one of an export's unused flags."""
    return name.startswith(_FLAG_PREFIXES)


def get_column_stem(name: str) -> str:
    """Strip the slot suffix from a condition column name. Other names are returned unchanged."""
    parsed = parse_condition(name)
    return parsed.stem if parsed else name


def get_harmonised_name(variants: Sequence[ConditionColumn]) -> str:
    """Return the harmonised name for one condition's columns, preserving the case of the preferred variant."""
    preferred = min(
        variants,
        key=lambda variant: (
            _NAMING_PREFERENCE.index(variant.system.lower()),
            variant.body,
        ),
    )
    return preferred.marker[: len(CONDITION_PREFIX)] + preferred.body


def group_by_harmonised_name(names: Sequence[str]) -> dict[str, list[str]]:
    """Map each condition's harmonised name to its source columns."""
    variants_by_key: dict[str, list[ConditionColumn]] = {}
    for candidate in parse_conditions(names):
        variants_by_key.setdefault(
            candidate.name if candidate.is_harmonised else candidate.key, []
        ).append(candidate)
    source_columns: dict[str, list[str]] = {}
    for variants in variants_by_key.values():
        source_columns.setdefault(get_harmonised_name(variants), []).extend(
            candidate.name for candidate in variants
        )
    return source_columns


def is_listed(candidate: ConditionColumn, entries: Sequence[str]) -> bool:
    """Return whether any entry matches the column by full name, stem or suffix.

    Suffix matching is case-sensitive only when both names use the CSV header style, starting with ``BD_``.
    """

    def matches_suffix(entry: str) -> bool:
        name, suffix = (
            text.replace("_", "")
            for text in (candidate.system + candidate.body, _strip_prefix(entry))
        )
        if not (entry.startswith("BD_") and candidate.name.startswith("BD_")):
            name, suffix = name.upper(), suffix.upper()
        return bool(suffix) and name.endswith(suffix)

    return (
        candidate.name in entries
        or candidate.stem in entries
        or any(map(matches_suffix, entries))
    )


def resolve_condition_column(condition: str, names: Sequence[str]) -> str | None:
    """Resolve a condition to a column: try an exact match, then a system-prefixed column, then an unprefixed one."""
    if condition in names:
        return condition
    key = _normalise_name(_strip_prefix(condition))
    candidates = parse_conditions(names)
    matches = [
        candidate
        for candidate in candidates
        if candidate.system and candidate.key == key
    ]
    matches += [
        candidate
        for candidate in candidates
        if _normalise_name(candidate.system + candidate.body) == key
    ]
    return matches[0].name if matches else None


def _strip_prefix(name: str) -> str:
    return (
        name[len(CONDITION_PREFIX) :]
        if name.lower().startswith(CONDITION_PREFIX)
        else name
    )


def _normalise_name(name: str) -> str:
    return name.replace("_", "").upper()
