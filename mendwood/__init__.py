"""Repair, clean and classify messy tables with Apache Spark."""

from mendwood.functions.dates import DateReading
from mendwood.functions.registry import register_functions
from mendwood.operators.classifiers import Classifier, ForestSettings, TreeSettings
from mendwood.operators.cleaning import clean_inputs, clean_table
from mendwood.operators.experiment import (
    COMPATIBLE,
    HOLDOUT,
    PARITY,
    Experiment,
    FitOn,
    JobOptions,
    classify_table,
    featurize_table,
)
from mendwood.operators.features import FeatureModel
from mendwood.operators.records import parse_records
from mendwood.operators.repair import RepairRules, repair_records
from mendwood.operators.saved_trees import SavedTrees
from mendwood.operators.terms import count_terms
from mendwood.sources.csv_reader import scan_csv
from mendwood.sources.text_files import scan_lines, write_records
from mendwood.spec import Kind, TableSpec

__all__ = [
    "COMPATIBLE",
    "HOLDOUT",
    "PARITY",
    "Classifier",
    "DateReading",
    "Experiment",
    "FeatureModel",
    "FitOn",
    "ForestSettings",
    "JobOptions",
    "Kind",
    "RepairRules",
    "SavedTrees",
    "TableSpec",
    "TreeSettings",
    "classify_table",
    "clean_inputs",
    "clean_table",
    "count_terms",
    "featurize_table",
    "parse_records",
    "register_functions",
    "repair_records",
    "scan_csv",
    "scan_lines",
    "write_records",
]
