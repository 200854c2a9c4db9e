"""Reports for assessing profile features before and after training."""

from pyspark.sql import DataFrame, SparkSession

from mendwood.operators import feature_stats
from mendwood.operators.classifiers import TreeSettings
from mendwood.operators.cleaning import is_scorable
from mendwood.operators.splitting import IS_TRAIN, keyed_split
from mendwood.operators.terms import count_terms
from mendwood.plans.features import featurized_profiles
from mendwood.plans.inputs import read_cleaned_profiles, profile_feed, with_stop_words

__all__ = [
    "bucket_vocabulary",
    "bucket_class_separation",
    "feature_slot_summary",
    "feed_bucket_drift",
    "approx_bin_thresholds",
    "approx_vocabulary_size",
    "approx_frequent_terms",
]

WIDE_RANGE_FEATURES = (
    "link_color",
    "sidebar_color",
    "tweet_count",
    "account_created_epoch",
    "tweet_created_epoch",
)


def bucket_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map hash buckets back to terms to make tree splits interpretable.

    Returns one row per non-empty bucket, with its most frequent term and the number of colliding terms.
    """
    return feature_stats.bucket_vocabulary(
        read_cleaned_profiles(spark, data_dir), with_stop_words(spark, data_dir)
    )


def bucket_class_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each hash bucket as a root split of the training set.

    A larger decrease from `impurity_before` to `impurity_after` means the bucket's presence is more predictive
    of the class.
    """
    spec = with_stop_words(spark, data_dir)
    train_df = keyed_split(read_cleaned_profiles(spark, data_dir), spec.key).filter(
        IS_TRAIN
    )
    return feature_stats.compute_bucket_impurity(
        count_terms(train_df, spec), spec, sorted(spec.classes)
    )


def feature_slot_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range, mean and non-zero count of each feature vector slot, per class.

    Slots that are always zero are included, since the report is meant to detect them.
    """
    experiment = featurized_profiles(spark, data_dir)
    return feature_stats.summarize_slots(
        experiment.features.assemble(experiment.rows), experiment.features.spec
    )


def feed_bucket_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure vocabulary drift between the training data and the feed.

    Returns one row per text column and bucket. A `drift_ratio` far from 1 indicates that the fitted weights are
    stale.
    """
    spec = with_stop_words(spark, data_dir)
    feed_df = profile_feed(spark, data_dir).filter(is_scorable(spec))
    baseline_df = read_cleaned_profiles(spark, data_dir)
    return feature_stats.compute_bucket_drift(
        count_terms(baseline_df, spec), count_terms(feed_df, spec), spec
    )


def approx_bin_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the tree bin thresholds for features with wide ranges.

    Returns one row per feature and bin boundary. Repeated thresholds indicate values, such as default zeros,
    that span multiple bins.
    """
    return feature_stats.compute_bin_thresholds(
        read_cleaned_profiles(spark, data_dir),
        WIDE_RANGE_FEATURES,
        TreeSettings.max_bins,
    )


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct terms per text column and class, and across `all` classes, to gauge hash collisions.

    Occurrence counts are exact, and distinct counts are usually within 1%.
    """
    return feature_stats.estimate_vocabulary_size(
        read_cleaned_profiles(spark, data_dir), with_stop_words(spark, data_dir)
    )


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent terms per class to identify stop word candidates.

    Includes every term with at least 0.2% of a class's occurrences in a text column, and none below 0.1%.
    """
    return feature_stats.find_frequent_terms(
        read_cleaned_profiles(spark, data_dir), with_stop_words(spark, data_dir)
    )
