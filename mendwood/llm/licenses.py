"""Licence recognition by sentence rules (German, Manabe and Inoue, 2010), in built-in functions only.

A text is cut into sentences, and those that may be legal are normalised and replaced by the identifiers of known
licence sentences. Ordered rules then read that sequence: a licence counts only if its sentences follow each other.
It is one pass without a shuffle.
"""

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mendwood.functions.text import lower_case
from mendwood.llm.license_rules import COMMON_LICENSES, LicenseRuleSet
from mendwood.llm.words import let

UNKNOWN = "unknown"
# A sentence ends at a blank line, or at a stop before white space, unless that stop abbreviates "version".
SENTENCE_END = r"[.!?](?<!\bv\.)[\"')*]*\s|\n[^\p{L}\p{N}\n]*+\n"
NEGATION_PATTERN = r"\b(?:not|never|no longer) (?:be |been )?(?:licensed|released|distributed|available|published) under\b"


def _has_legal_keyword(lowered: Column, book: LicenseRuleSet) -> Column:
    return reduce(or_, (lowered.contains(stem) for stem in book.stems))


def normalize_sentence(lowered: Column) -> Column:
    """A lower-case sentence as words and numbers between single spaces, without comment marks or British spelling."""
    spelled = F.regexp_replace(
        F.replace(lowered, F.lit("©"), F.lit(" copyright ")), "licenc", "licens"
    )
    return F.trim(F.regexp_replace(spelled, r"[^\p{L}\p{N}]+", " "))


def _match_sentence_identifiers(
    sentence: Column, is_legal: Column, book: LicenseRuleSet
) -> Column:
    """The known sentences within a normalised one, in order; lists and headings often run several together."""
    places = F.array(
        *(
            F.struct(
                F.regexp_instr(sentence, F.lit(pattern)).alias("place"),
                F.lit(name).alias("name"),
            )
            for name, pattern in book.sentences.items()
        )
    )
    found = F.sort_array(F.filter(places, lambda known: known["place"] > 0))["name"]

    def known_or_not(names: Column) -> Column:
        is_unknown = F.when(F.size(names) == 0, is_legal).otherwise(
            sentence.rlike(NEGATION_PATTERN)
        )
        return F.when(is_unknown, F.array(F.lit(UNKNOWN))).otherwise(names)

    return let(found, known_or_not)


def extract_sentence_identifiers(lowered: Column, book: LicenseRuleSet) -> Column:
    """The identifiers of the known sentences of a lower-case text, with `UNKNOWN` for legal ones not in the book."""

    def is_candidate(sentence: Column) -> Column:
        is_hinted = let(
            normalize_sentence(sentence),
            lambda plain: reduce(or_, map(plain.contains, book.stems + book.hints)),
        )
        return _may_contain_legal_text(sentence, book) & (
            is_hinted | _has_legal_keyword(_unwrap_sentence(sentence), book)
        )

    def looked_up(sentence: Column) -> Column:
        return let(
            normalize_sentence(sentence),
            lambda plain: _match_sentence_identifiers(
                plain, _has_legal_keyword(_unwrap_sentence(sentence), book), book
            ),
        )

    def identified(text: Column) -> Column:
        names = F.flatten(
            F.transform(F.filter(F.split(text, SENTENCE_END), is_candidate), looked_up)
        )
        return F.when(_may_contain_legal_text(text, book), names).otherwise(
            F.array().cast("array<string>")
        )

    return let(lowered, identified)


def _unwrap_sentence(sentence: Column) -> Column:
    """A sentence on one line, without the comment marks that began its lines."""
    return F.regexp_replace(sentence, r"[ \t\r]?\n[\s*#/;>-]*+", " ")


def _may_contain_legal_text(text: Column, book: LicenseRuleSet) -> Column:
    """A quick test that spares most texts the cutting. It allows for anything between the words of a stem or hint."""
    tests = (
        reduce(and_, map(text.contains, phrase.split(" ")))
        for phrase in book.stems + book.hints
    )
    return reduce(or_, tests)


def _rule_pattern(steps: str) -> str:
    """A rule as a pattern over identifiers that stand in angle brackets."""
    return "".join(
        rf"(?:\Q<{step.removesuffix('?')}>\E){'?' * step.endswith('?')}"
        for step in steps.split()
    )


def match_licenses(identifiers: Column, book: LicenseRuleSet) -> Column:
    """The distinct licences whose rules match in a sequence of identifiers, in order of appearance."""
    rules = [(name, _rule_pattern(steps)) for name, steps in book.rules]
    sequence = F.concat(F.lit("<"), F.array_join(identifiers, "><"), F.lit(">"))
    matches = F.regexp_extract_all(
        sequence, F.lit("|".join(pattern for _, pattern in rules)), 0
    )

    def license_of(match: Column) -> Column:
        return F.coalesce(
            *(F.when(match.rlike(f"^{pattern}$"), name) for name, pattern in rules)
        )

    return F.array_distinct(F.transform(matches, license_of))


def scan_licenses(docs: DataFrame, book: LicenseRuleSet = COMMON_LICENSES) -> DataFrame:
    """One row per row of `docs`: `doc_id`, `license`, `licenses`, `sentence_ids` and `n_unknown_sentences`.

    `licenses` holds SPDX identifiers in order of appearance, and `license` joins them by " AND " or is null if there
    are none. Unknown legal sentences deserve a look, as they may add terms; so does a denial ("not licensed under"),
    which counts as unknown. Null and empty texts have no sentences. Texts are read whole, repeated rows and null ids
    pass through, other columns are ignored, and an empty table gives an empty result.
    """
    identifiers = extract_sentence_identifiers(
        F.expr(lower_case("coalesce(text, '')")), book
    )
    return (
        docs.select("doc_id", identifiers.alias("sentence_ids"))
        .withColumn("licenses", match_licenses(F.col("sentence_ids"), book))
        .select(
            "doc_id",
            F.nullif(F.array_join("licenses", " AND "), F.lit("")).alias("license"),
            "licenses",
            "sentence_ids",
            F.size(F.filter("sentence_ids", lambda name: name == UNKNOWN)).alias(
                "n_unknown_sentences"
            ),
        )
    )
