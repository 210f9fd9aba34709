"""Study configuration dataclasses. ``settings_file`` loads them from YAML, TOML or JSON."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from epitally.design import Grouping, RateDesign, group_name
from epitally.functions.parsing import ISO_DATE
from epitally.operators.derive import AgeGroupRule, Merges, QuintileRule, Recodes
from epitally.operators.disclosure import SUPPRESSION_THRESHOLD
from epitally.operators.disparity import Comparison
from epitally.operators.record_link import LinkKeys
from epitally.operators.standardise import Standardisation
from epitally.operators.table_one import TableOne
from epitally.sources.lookups import LookupFile


@dataclass(frozen=True)
class LinkedSources:
    """Extracts from the older and newer record systems, and the lookup of practices that migrated between them."""

    gold: str
    aurum: str
    moves: LookupFile


@dataclass(frozen=True)
class ConditionChoice:
    """The conditions to select from an extract. All are selected if ``names`` is not set.

    With a ``map``, ``names`` refers to its short names, which become the cohort's column names. ``keep_unmatched``
    keeps a name with no matching column as a condition with no cases. For ``first_key_only``, see
    ``resolve_mapped_columns``. With ``keep_unmapped_files``, a CSV file with no matches in the map keeps all its
    conditions.
    """

    names: Sequence[str] | None = None
    map: LookupFile | None = None
    first_key_only: bool = False
    keep_unmatched: bool = False
    keep_unmapped_files: bool = False


@dataclass(frozen=True)
class RecordLink:
    """External records to join one-to-one. Duplicate IDs fail the run if ``strict``, and are otherwise not linked."""

    path: str
    keys: LinkKeys = LinkKeys()
    strict: bool = False


@dataclass(frozen=True)
class Processing:
    """Settings for building the cohort from either a single ``extract`` or two ``linked`` extracts.

    ``csv_columns`` limits the non-condition columns read from CSV. If it also lists conditions, only those are read.
    """

    extract: str | None = None
    linked: LinkedSources | None = None
    csv_columns: Sequence[str] | None = None
    conditions: ConditionChoice = ConditionChoice()
    hospital: RecordLink | None = None
    merges: Merges = field(default_factory=dict)
    drop_merged: bool = True
    recodes: Recodes = field(default_factory=dict)
    deprivation: Sequence[LookupFile] = ()
    quintiles: QuintileRule | None = None
    age_split: AgeGroupRule | None = None

    def __post_init__(self) -> None:
        if (self.extract is None) == (self.linked is None):
            raise ValueError("give either one extract or two linked sources")

    @property
    def input_paths(self) -> list[str]:
        """The paths of all input files and folders used to build the cohort."""
        extracts = (
            [self.linked.gold, self.linked.aurum, self.linked.moves.path]
            if self.linked
            else [self.extract]
        )
        return extracts + [
            source.path
            for source in (self.conditions.map, self.hospital, *self.deprivation)
            if source
        ]


@dataclass(frozen=True)
class Batching:
    """The number of conditions per batch in the rates stage, and whether each batch gets a column-pruned cohort copy.

    Interrupted runs resume at batch boundaries. The default size keeps scans narrow enough for Spark's whole-stage
    codegen. With ``sparse``, rates are computed from a materialised copy of the cohort that lists each patient's
    conditions, so batches can be any size. This is worthwhile for about a hundred conditions or more.
    """

    size: int = 64
    column_files: bool = False
    sparse: bool = False

    def __post_init__(self) -> None:
        if self.size < 1:
            raise ValueError("a batch must hold at least one condition")

    def split(self, conditions: Sequence[str]) -> list[list[str]]:
        """Split the conditions into batches, preserving their order."""
        return [
            list(conditions[start : start + self.size])
            for start in range(0, len(conditions), self.size)
        ]


@dataclass(frozen=True)
class Censoring:
    """The small-count suppression threshold (inclusive), and whether standardised rates are also published.

    With a ``view_prefix`` such as 'health.asthma_', the catalog views ``health.asthma_crude`` and
    ``health.asthma_standardised`` always point to the current release.
    """

    threshold: int = SUPPRESSION_THRESHOLD
    standardised: bool = True
    view_prefix: str | None = None


@dataclass(frozen=True)
class Report:
    """The descriptive table layout, and the crude and standardised groups to include in trend charts."""

    table_one: TableOne | None = None
    crude_groups: Sequence[str] = ("Overall",)
    standardised_groups: Sequence[str] = ("Overall",)


@dataclass(frozen=True)
class Study:
    """A study's inputs, design and output folder. Without ``out_dir`` it runs in a new scratch folder.

    A study either builds its cohort using ``processing`` or reads an existing ``cohort`` (a Parquet table or a folder
    of CSV files). A study in a ``Programme`` sets neither, and requires a ``name``.
    """

    design: RateDesign
    standard_population: LookupFile
    processing: Processing | None = None
    cohort: str | None = None
    name: str | None = None
    out_dir: str | None = None
    groupings: Sequence[Grouping] = ()
    batching: Batching = Batching()
    standardisation: Standardisation = field(default_factory=Standardisation)
    comparison: Comparison = Comparison()
    censoring: Censoring = Censoring()
    report: Report = Report()

    @property
    def crude_groupings(self) -> list[Grouping]:
        """The configured groupings plus those required for standardisation, deduplicated by name."""
        by_name: dict[str, Grouping] = {}
        for grouping in (*self.groupings, *self.standardisation.groupings.values()):
            by_name.setdefault(group_name(grouping).lower(), grouping)
        return list(by_name.values())


@dataclass(frozen=True)
class Programme:
    """Named studies that share one cohort. A study's ``out_dir`` defaults to a subfolder of the programme's."""

    processing: Processing
    studies: Sequence[Study]
    out_dir: str | None = None
    date_format: str = ISO_DATE

    def __post_init__(self) -> None:
        if any(
            not study.name or study.processing or study.cohort for study in self.studies
        ):
            raise ValueError(
                "each study of a programme needs a name, and has no processing or cohort of its own"
            )
        names = [study.name.lower() for study in self.studies]
        if duplicate_names := sorted({name for name in names if names.count(name) > 1}):
            raise ValueError(
                f"several studies share the name {', '.join(duplicate_names)}"
            )
