"""Command line: ``python -m epitally study.yml [stage]``."""

import argparse
import logging
from collections.abc import Sequence

from epitally.session import start_session
from epitally.sources.folders import scratch_folder
from epitally.study.programme import run_programme
from epitally.study.runner import STAGES, run_study, study_status
from epitally.study.settings import Programme
from epitally.study.settings_file import load_study


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the study, or the programme of studies, that a settings file describes."""
    parser = argparse.ArgumentParser(
        prog="epitally", description="Run an incidence and prevalence study on Spark."
    )
    parser.add_argument("settings", help="the study's settings, as YAML, TOML or JSON")
    parser.add_argument(
        "stage",
        nargs="?",
        choices=STAGES,
        help="the stage to run; by default all stale ones",
    )
    parser.add_argument(
        "--onwards", action="store_true", help="also run the stages after the named one"
    )
    parser.add_argument(
        "--status",
        action="store_true",
        help="only tell which stages are out of date, and why",
    )
    parser.add_argument(
        "--study",
        action="append",
        default=[],
        help="of a programme, run only this study",
    )
    parser.add_argument(
        "--cores",
        type=int,
        help="run on this many local cores instead of under spark-submit",
    )
    options = parser.parse_args(arguments)

    study = load_study(options.settings)
    if study.out_dir is None:
        parser.error("the settings must name an out_dir")
    is_programme = isinstance(study, Programme)
    if (options.stage or options.status) if is_programme else options.study:
        parser.error(
            "a stage and --status are for a single study, and --study is for a programme"
        )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("epitally").setLevel(logging.INFO)

    spark = start_session(options.cores)
    scratch = scratch_folder(spark)
    try:
        if is_programme:
            run_programme(spark, study, options.study)
        elif options.status:
            for stage, reasons in study_status(spark, study).items():
                print(f"{stage}: {'; '.join(reasons) or 'up to date'}")
        else:
            run_study(spark, study, options.stage, options.onwards)
    finally:
        scratch.remove()


if __name__ == "__main__":
    main()
