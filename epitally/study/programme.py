"""Run multiple studies on a shared cohort that is built once. No study modifies the cohort or affects another study."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from itertools import permutations

from pyspark.sql import DataFrame, SparkSession

from epitally.design import Strata
from epitally.functions.columns import require_columns
from epitally.functions.condition_names import resolve_condition_column
from epitally.session import run_concurrently
from epitally.sources.folders import is_within_folder
from epitally.sources.outputs import OutputFolder
from epitally.study.lineage import Lineage, Stage
from epitally.study.process import COHORT, build_cohort
from epitally.study.runner import run_study
from epitally.study.settings import Programme, Study

SHARED_DIR = "shared"
STUDIES_DIR = "studies"


def run_programme(
    spark: SparkSession, programme: Programme, only: Sequence[str] = ()
) -> dict[str, OutputFolder]:
    """Refresh the shared cohort, run all studies (or those named in ``only``) and return their output folders.

    Up-to-date stages are skipped, so a study can be added, changed or rerun independently. The cohort is checked for
    the required columns of all selected studies before any starts. Studies run concurrently, and a failure in one does
    not stop the others.
    """
    out = OutputFolder(spark, programme.out_dir)
    shared_out = OutputFolder(spark, out.path(SHARED_DIR))
    studies = resolve_studies(spark, replace(programme, out_dir=out.root))
    if unknown_names := [name for name in only if name not in studies]:
        raise ValueError(
            f"no study is named {', '.join(unknown_names)}; the studies are {', '.join(studies)}"
        )
    selected_studies = {name: studies[name] for name in only or studies}

    process_stage = Stage(
        partial(build_cohort, shared_out, programme.processing, programme.date_format),
        files=programme.processing.input_paths,
        writes=[COHORT],
        settings={
            "processing": programme.processing,
            "date_format": programme.date_format,
        },
    )
    lineage = Lineage(spark, {"process": process_stage}, shared_out.path)
    if lineage.faults("process"):
        lineage.run("process")
    cohort = shared_out.read_parquet(COHORT)
    for name, study in selected_studies.items():
        require_columns(
            cohort,
            _required_columns(study, cohort),
            f"for the study {name}, the shared cohort",
        )
    folders = run_concurrently(
        spark,
        *(partial(run_study, spark, study) for study in selected_studies.values()),
    )
    return dict(zip(selected_studies, folders, strict=True))


def resolve_studies(spark: SparkSession, programme: Programme) -> dict[str, Study]:
    """Return the studies by name, with cohort and output paths set so that ``run_study`` can run individual stages.

    Raises ``ValueError`` if an output folder equals, or is nested in, that of another study or of the cohort.
    """
    out = OutputFolder(spark, programme.out_dir)
    cohort_path = out.path(f"{SHARED_DIR}/{COHORT}")
    studies = {
        study.name: replace(
            study,
            cohort=cohort_path,
            out_dir=study.out_dir or out.path(f"{STUDIES_DIR}/{study.name}"),
        )
        for study in programme.studies
    }
    out_dirs = {"the cohort": out.path(SHARED_DIR)} | {
        f"the study {name}": study.out_dir for name, study in studies.items()
    }
    for inner, outer in permutations(out_dirs, 2):
        if is_within_folder(spark, out_dirs[inner], out_dirs[outer]):
            raise ValueError(
                f"{inner} and {outer} share the output folder {out_dirs[outer]}"
            )
    return studies


def _required_columns(study: Study, cohort: DataFrame) -> list[str]:
    conditions = [
        resolve_condition_column(name, cohort.columns) or name
        for name in study.design.conditions or ()
    ]
    layout = study.report.table_one
    table_one_columns = (
        [*layout.categorical, *layout.numeric, *filter(None, [layout.group])]
        if layout
        else []
    )
    strata = Strata.of_groupings(study.crude_groupings)
    return [
        *study.design.follow_up.columns,
        *strata.columns,
        *conditions,
        *table_one_columns,
    ]
