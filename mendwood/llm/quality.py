"""Quality screening: fixed base rules, then robust outlier detection among a document's peers.

Each document becomes a vector of transformed statistics. Its peers, the documents of the same language and source,
give a minimum-covariance-determinant estimate, which junk cannot pull towards itself. A document is rejected when its
Mahalanobis distance from that estimate is too large. Everything runs as built-in functions.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mendwood.functions.quoting import identifier
from mendwood.llm.robust_covariance import (
    chi_squared_quantile,
    fit_estimates,
    round_to_grid,
    squared_mahalanobis_distance,
)
from mendwood.llm.words import WORD_PATTERN, let, null_to_empty, split_words
from mendwood.local import broadcast_if_small
from mendwood.workspace import checkpoint, materialize

STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
RESULT_COLUMNS = ("base_failed", "kept", "distance")
SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW_SIZE = 3

# The coordinates of a document, each with the least standard deviation it is credited with. Differences below that
# are ordinary in any prose, however uniform the peers are. Logarithms and arcsine roots even out the variances.
OUTLIER_FEATURES = {
    "ln(n_words)": 1.0,
    "ln(word_chars / n_words)": 0.1,
    "asin(sqrt(n_symbols / word_chars))": 0.03,
    "asin(sqrt(n_capitals / word_chars))": 0.08,
    "asin(sqrt(n_non_letters / word_chars))": 0.1,
    "asin(sqrt(n_dup_lines / n_lines))": 0.2,
    "asin(sqrt(n_repeat_words / n_words))": 0.2,
}


@dataclass(frozen=True)
class QualityRules:
    """What makes a document fail.

    It fails the base rules with fewer than `min_words` words, or with more than `max_repeat_percent` of them in
    repeated windows. Of the others, the nearest share `support` defines what is normal, and a document is an outlier
    if a normal one would lie as far out with a probability below `outlier_probability`. A language and source with
    fewer than `min_peers` documents is judged by the whole language, and a language with fewer by the whole corpus.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    support: float = 0.6
    outlier_probability: float = 1e-6
    min_peers: int = 50


def _filter_repeated_keys(ordered: Column, key: Callable[[Column], Column]) -> Column:
    """The elements of a sorted array whose key occurs more than once."""

    def repeated(items: Column) -> Column:
        return F.filter(
            items,
            lambda item, i: key(item).isin(
                key(F.get(items, i - 1)), key(F.get(items, i + 1))
            ),
        )

    return let(ordered, repeated)


def _count_repeated_words(words: Column) -> Column:
    """How many words lie in a window that occurs twice or more.

    Sorting one number per window, a hash above its position, rules out most windows. The others are compared as text.
    """

    def hashed(start: Column) -> Column:
        return (
            F.shiftleft(
                F.xxhash64(*(words[start + k] for k in range(REPEAT_WINDOW_SIZE))), 32
            )
            + start
        )

    def spelled(hashed_window: Column) -> Column:
        start = hashed_window.bitwiseAND(0x7FFFFFFF).cast("int")
        return F.struct(
            F.array_join(F.slice(words, start + 1, REPEAT_WINDOW_SIZE), " ").alias(
                "text"
            ),
            start.alias("start"),
        )

    windows = F.sort_array(
        F.transform(F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW_SIZE), hashed)
    )
    suspects = _filter_repeated_keys(windows, lambda window: F.shiftright(window, 32))
    repeats = _filter_repeated_keys(
        F.sort_array(F.transform(suspects, spelled)), lambda window: window["text"]
    )
    covered = F.flatten(
        F.transform(
            repeats,
            lambda window: F.sequence(
                window["start"], window["start"] + REPEAT_WINDOW_SIZE - 1
            ),
        )
    )
    return F.when(
        F.size(words) > REPEAT_WINDOW_SIZE, F.size(F.array_distinct(covered))
    ).otherwise(0)


def text_statistics(text: Column | str) -> Column:
    """A struct of the counts that the rules look at. All are 0 for a null or blank text."""
    text = null_to_empty(text)

    def counted(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_non_letters": F.regexp_count(text, F.lit(r"[^\p{L}\p{M}\x20\x09-\x0D]")),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    worded_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        split_words(text),
        lambda words: let(worded_lines, lambda lines: counted(words, lines)),
    )


def _scope_key(*columns: str) -> Column:
    """A number for the documents that agree in `columns`, where null is a value of its own."""
    return F.xxhash64(
        F.to_json(
            F.array(F.lit("corpus"), *(F.col(name).cast("string") for name in columns))
        )
    )


def _assign_peer_groups(points: DataFrame, min_peers: int) -> DataFrame:
    """For each `own_scope`, the narrowest of its scopes that has enough documents, as `group`."""
    sizes = points.groupBy("own_scope", "language_scope").agg(
        F.count("*").alias("n_own")
    )
    language_sizes = sizes.groupBy("language_scope").agg(
        F.sum("n_own").alias("n_language")
    )
    group = (
        F.when(F.col("n_own") >= min_peers, F.col("own_scope"))
        .when(F.col("n_language") >= min_peers, F.col("language_scope"))
        .otherwise(_scope_key())
    )
    return checkpoint(
        sizes.join(language_sizes, "language_scope").select(
            "own_scope", group.alias("group")
        )
    )


def _apply_quality_rules(
    docs: DataFrame, carry: Sequence[str], rules: QualityRules
) -> DataFrame:
    """The statistics and the verdict of every row, beside a struct `carried` of its columns `carry`."""
    too_short = F.col("n_words") < max(rules.min_words, 1)
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    measured = materialize(
        docs.select(
            F.struct(*map(identifier, carry)).alias("carried"),
            _scope_key("lang", "source").alias("own_scope"),
            _scope_key("lang").alias("language_scope"),
            F.inline(F.array(text_statistics("text"))),
        )
        .withColumn("base_failed", too_short | too_repetitive)
        .withColumn(
            "point",
            F.when(
                ~F.col("base_failed"),
                F.array(*(round_to_grid(F.expr(c)) for c in OUTLIER_FEATURES)),
            ),
        ),
        "text-statistics",
    )
    points = measured.filter(~F.col("base_failed"))
    peer_groups = _assign_peer_groups(points, rules.min_peers)
    used_groups = broadcast_if_small(checkpoint(peer_groups.select("group").distinct()))
    memberships = points.select(
        F.explode(F.array("own_scope", "language_scope", _scope_key())).alias("group"),
        "point",
    )
    estimates = fit_estimates(
        memberships.join(used_groups, "group"),
        list(OUTLIER_FEATURES.values()),
        rules.support,
    )
    limit = (
        chi_squared_quantile(1 - rules.outlier_probability, len(OUTLIER_FEATURES))
        ** 0.5
    )
    return (
        measured.join(broadcast_if_small(peer_groups), "own_scope", "left")
        .join(estimates, "group", "left")
        .withColumn(
            "distance",
            F.when(
                ~F.col("base_failed"),
                F.sqrt(squared_mahalanobis_distance(len(OUTLIER_FEATURES))),
            ),
        )
        .withColumn("kept", F.coalesce(F.col("distance") <= limit, F.lit(False)))
    )


def evaluate_quality(
    docs: DataFrame,
    carry: Sequence[str] = ("doc_id",),
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """The columns `carry` of every row, its `STATISTICS` and its `VERDICT`.

    `docs` needs `text`, `lang` and `source`; other columns are ignored unless carried. A null, empty or short text
    fails the base rules, has no `distance` and takes no part in the estimates. A null language or source is one of
    its own. Texts are measured whole. Repeated rows count as often as they occur, and get equal verdicts. A carried
    column gives way to a result of the same name. An empty table gives an empty result.
    """
    results = (*STATISTIC_COLUMNS, *RESULT_COLUMNS)
    carried = (
        F.col("carried")[name].alias(name) for name in carry if name not in results
    )
    return _apply_quality_rules(docs, carry, rules).select(*carried, *results)


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """The rows that `judge_quality` keeps, with all their columns unchanged."""
    return (
        _apply_quality_rules(docs, docs.columns, rules)
        .filter("kept")
        .select("carried.*")
    )
