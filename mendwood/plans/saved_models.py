"""Scoring and analysis jobs for the trees and forests in the `model_nodes` and `model_catalog` tables."""

from pyspark.sql import DataFrame, SparkSession

from mendwood.operators.classifiers import FOREST, TREE
from mendwood.operators.cleaning import clean_inputs
from mendwood.operators.saved_trees import prune
from mendwood.plans.inputs import read_cleaned_profiles, profile_feed, load_saved_models
from mendwood.profiles import PROFILES

__all__ = [
    "score_saved_models",
    "saved_node_traffic",
    "prune_saved_trees",
    "forest_size_curve",
]


def score_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the feed with every model that has saved nodes.

    Returns one row per model and scorable feed row, after deduplication. Labels are not required.
    """
    scorable_df = clean_inputs(profile_feed(spark, data_dir), PROFILES)
    scored_df = load_saved_models(spark, data_dir).score(scorable_df, PROFILES.key)
    return scored_df.withColumnRenamed("predicted_label", "predicted_gender")


def saved_node_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the profiles routed to each saved tree node to find unused or inaccurate branches.

    Returns one row per node, including unreached nodes, with the number of cleaned profiles that reach it and
    how many match its class.
    """
    traffic_df = load_saved_models(spark, data_dir).node_traffic(
        read_cleaned_profiles(spark, data_dir)
    )
    return traffic_df.drop("is_leaf").withColumnRenamed("node_label", "node_gender")


def prune_saved_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply reduced-error pruning to the saved single-tree models, using the cleaned profiles as held-out data.

    A subtree is kept only if it makes fewer errors than a leaf in its place would. Returns the
    remaining nodes.
    """
    traffic_df = load_saved_models(spark, data_dir, TREE).node_traffic(
        read_cleaned_profiles(spark, data_dir)
    )
    return prune(traffic_df).withColumnRenamed("node_label", "node_gender")


def forest_size_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each saved forest by tree count to weigh accuracy against scoring time.

    Returns one row per forest and tree count, with accuracy on the cleaned profiles and the number of
    predictions changed by the last tree.
    """
    return load_saved_models(spark, data_dir, FOREST).size_curve(
        read_cleaned_profiles(spark, data_dir)
    )
