"""Jobs for profile featurization, its intermediate stages and train/test splitting."""

from pyspark.sql import DataFrame, SparkSession

from mendwood.operators import cleaning, splitting, terms
from mendwood.operators.dictionary import CategoryDictionary
from mendwood.operators.experiment import (
    COMPATIBLE,
    HOLDOUT,
    Experiment,
    JobOptions,
    featurize_table,
)
from mendwood.operators.features import (
    FEATURES,
    LABEL_INDEX,
    FeatureModel,
    explode_features,
)
from mendwood.plans.inputs import (
    read_cleaned_profiles,
    profile_feed,
    raw_profiles,
    with_stop_words,
)
from mendwood.profiles import PROFILES
from mendwood.sources.tables import write_table
from mendwood.workspace import checkpoint, new_scratch_path

__all__ = [
    "index_labels",
    "index_time_zones",
    "tokenize_texts",
    "remove_stop_words",
    "hashed_term_counts",
    "idf_weights",
    "tf_idf_weights",
    "featurize_profiles",
    "featurize_train_only",
    "featurize_feed",
    "keyed_split",
    "random_split",
    "split_class_balance",
]


def featurized_profiles(
    spark: SparkSession, data_dir: str, options: JobOptions = COMPATIBLE
) -> Experiment:
    """Clean and split the profiles, and fit the feature model according to `options`."""
    return featurize_table(
        raw_profiles(spark, data_dir), with_stop_words(spark, data_dir), options
    )


def build_timezone_dictionary(spark: SparkSession, data_dir: str) -> CategoryDictionary:
    """Fit a category dictionary on the time zones of the cleaned profiles."""
    return CategoryDictionary.fit(
        read_cleaned_profiles(spark, data_dir), "user_timezone"
    )


def index_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Index the class labels by descending frequency.

    The dictionary is saved to `classes` so that predicted indexes can be decoded to class names.
    """
    output_dir = output_dir or new_scratch_path(spark, "labels")
    label_dictionary = CategoryDictionary.fit(
        read_cleaned_profiles(spark, data_dir), "gender"
    )
    label_dictionary.save(f"{output_dir}/classes")
    return label_dictionary.entries.selectExpr(
        "value AS gender", "index AS label_index", "n_rows"
    )


def index_time_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each feed row's time zone using a dictionary fitted on the cleaned profiles.

    Time zones unseen during training are flagged and share the index after the last known one.
    """
    timezone_dictionary = build_timezone_dictionary(spark, data_dir)
    feed_df = profile_feed(spark, data_dir, ["user_timezone"])
    encoded_df = timezone_dictionary.encode(
        cleaning.fill_category(feed_df, ["user_timezone"]),
        "user_timezone",
        "zone_index",
    )
    return encoded_df.selectExpr(
        "*", f"zone_index = {timezone_dictionary.size} AS is_unseen"
    )


def tokenize_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize every post and description, returning one row per lowercase token.

    Splits on each whitespace character, so punctuation stays attached and consecutive spaces produce empty
    tokens.
    """
    return terms.token_occurrences(
        raw_profiles(spark, data_dir), PROFILES, PROFILES.key
    )


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each text and remove its stop words.

    Returns one row per non-null text, with the remaining terms joined by spaces and the counts before and after.
    """
    spec = with_stop_words(spark, data_dir)
    filtered_df = terms.remove_stop_words(
        terms.tokenize(raw_profiles(spark, data_dir), spec, spec.key), spec
    )
    return filtered_df.selectExpr(
        "row_id",
        "text_column",
        "size(tokens) AS n_tokens",
        "size(terms) AS n_terms",
        "array_join(terms, ' ') AS terms",
    )


def hashed_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hashed term frequencies for each text after stop word removal.

    Returns one row per text and non-empty bucket. Feature hashing needs no vocabulary, but terms can collide.
    """
    spec = with_stop_words(spark, data_dir)
    return terms.explode_bucket_counts(
        terms.count_terms(raw_profiles(spark, data_dir), spec), spec, spec.key
    )


def idf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inverse document frequency over the cleaned profiles, per text column and bucket.

    Empty buckets are included. `idf` is ln((document count + 1) / (document frequency + 1)).
    """
    spec = with_stop_words(spark, data_dir)
    return terms.idf_weights(
        terms.explode_document_buckets(
            terms.count_terms(read_cleaned_profiles(spark, data_dir), spec), spec
        ),
        spec,
    )


def tf_idf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights by multiplying each cleaned profile's bucket counts by their `idf`.

    Weights are not normalized, and zero weights are omitted.
    """
    spec = with_stop_words(spark, data_dir)
    texts_df = read_cleaned_profiles(spark, data_dir).select(
        "row_id", "text", "description"
    )
    return terms.tf_idf(checkpoint(terms.count_terms(texts_df, spec)), spec, spec.key)


def featurize_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build training vectors using a feature model fitted on all cleaned profiles.

    Writes one label and vector per profile to the `vectors` table, and the fitted dictionaries and weights
    to `features`. Returns one row per profile and slot, omitting zero-valued text slots.
    """
    output_dir = output_dir or new_scratch_path(spark, "featurize")
    experiment = featurized_profiles(spark, data_dir)
    experiment.features.save(f"{output_dir}/features")
    vectors_df = write_table(
        experiment.vectors().select("row_id", LABEL_INDEX, FEATURES),
        f"{output_dir}/vectors",
    )
    return explode_features(vectors_df, PROFILES, ["row_id", LABEL_INDEX]).select(
        "row_id", "slot", LABEL_INDEX, "slot_value"
    )


def featurize_train_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build vectors with calendar date parsing, fitting features on the training set only to avoid leakage.

    Returns the same columns as `featurize_profiles`, plus `split_name`.
    """
    vectors_df = featurized_profiles(spark, data_dir, HOLDOUT).vectors()
    slots_df = explode_features(
        vectors_df, PROFILES, ["row_id", "split_name", LABEL_INDEX]
    )
    return slots_df.select("row_id", "slot", "split_name", LABEL_INDEX, "slot_value")


def featurize_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a feature model, save it to `features`, then reload it to featurize the scorable feed rows.

    Feed rows get exactly the slots used in training and never affect the fit.
    """
    model_dir = f"{output_dir or new_scratch_path(spark, 'featurize')}/features"
    featurized_profiles(spark, data_dir).features.save(model_dir)
    feature_model = FeatureModel.load(spark, model_dir)
    spec = feature_model.spec
    scorable_df = cleaning.clean_inputs(profile_feed(spark, data_dir), spec)
    return explode_features(
        feature_model.assemble(terms.count_terms(scorable_df, spec)), spec, spec.key
    )


def keyed_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each cleaned profile to the training or test set by hashing its ID.

    About 70% of rows go to training. Assignments are stable when the table grows or is rewritten.
    """
    ids_df = read_cleaned_profiles(spark, data_dir).select("row_id")
    return splitting.keyed_split(ids_df, PROFILES.key)


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a seeded random train/test split to the cleaned profiles, as required for tables without a key.

    About 70% of rows go to training. The split is reproducible only while the stored input is unchanged.
    """
    return splitting.random_split(
        read_cleaned_profiles(spark, data_dir).select("row_id", "gender")
    )


def split_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare class distributions between the training and test sets of the keyed split.

    The test set proportion of the class marked `is_majority` is the baseline accuracy that a model must beat.
    """
    cleaned_df = cleaning.clean_table(
        raw_profiles(spark, data_dir), PROFILES, ["account_id"]
    )
    balance_df = splitting.class_balance(
        splitting.keyed_split(cleaned_df, PROFILES.key), "gender", "account_id"
    )
    return balance_df.withColumnRenamed("n_groups", "n_accounts")
