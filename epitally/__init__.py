"""Incidence and prevalence studies over patient records, on Spark."""

from epitally.design import Calendar, FollowUp, RateDesign, RateScale, Step, Strata
from epitally.operators.disclosure import censor_crude, censor_standardised
from epitally.operators.disparity import Comparison, score_subgroups
from epitally.operators.rates import crude_rates
from epitally.operators.standardise import Standardisation, standardise_cohort
from epitally.operators.survival import risk_curves
from epitally.session import start_session
from epitally.study.lineage import StaleTableError
from epitally.study.programme import run_programme
from epitally.study.runner import run_study, study_status
from epitally.study.settings import Programme, Study
from epitally.study.settings_file import load_study

__all__ = [
    "Calendar",
    "Comparison",
    "FollowUp",
    "Programme",
    "RateDesign",
    "RateScale",
    "StaleTableError",
    "Standardisation",
    "Step",
    "Strata",
    "Study",
    "censor_crude",
    "censor_standardised",
    "crude_rates",
    "load_study",
    "risk_curves",
    "run_programme",
    "run_study",
    "score_subgroups",
    "standardise_cohort",
    "start_session",
    "study_status",
]
