"""Quality filtering by outlier detection on text statistics, using only built-in functions.

Two threshold rules remove texts that are too short or too repetitive. Each remaining text is mapped
to a feature vector and compared with a robust estimate for its language and source, so the baseline
is learned from the corpus without being distorted by low-quality documents.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plateflow.functions.barriers import optimizer_barrier
from plateflow.llm.corpus import coalesce_empty, row_key, anti_join_rows
from plateflow.llm.robust_covariance import (
    chi_squared_quantile,
    robust_estimates,
    squared_distance,
)
from plateflow.operators.joins import lookup_join
from plateflow.sources.scratch import stage, staged

WINDOW_WORDS = 8
COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# Feature expression (transformed to be roughly symmetric) -> scale (a negligible difference in it).
_FEATURES = {
    "ln(word_chars / n_words)": 0.1,
    "ln(1 + n_distinct_words) / ln(1 + n_words)": 0.035,
    "sqrt(n_symbols / n_words)": 0.06,
    "sqrt(n_capitals / word_chars)": 0.06,
    "sqrt(1 - n_letters / word_chars)": 0.08,
    "sqrt(n_dup_lines / n_lines)": 0.15,
    "sqrt(n_repeat_words / n_words)": 0.15,
}


@dataclass(frozen=True)
class QualityRules:
    """Fixed thresholds and outlier detection settings.

    `support` is the fraction of a group assumed to be clean, and `tail` is the probability that a
    normally distributed vector exceeds the cutoff. A source with fewer than `min_group` documents
    in a language is too small to estimate a covariance, so it falls back to the language-level
    estimate, or to the corpus-level estimate if the language is also too small.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    support: float = 0.6
    tail: float = 1e-7
    min_group: int = 100


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return doc_id, `COUNT_COLUMNS`, base_failed, Mahalanobis `distance` and `kept` for each row.

    Null text is treated as empty and fails the threshold rules; such rows have a null distance. A
    null lang or source is a regular grouping value. Duplicate rows are each counted and returned,
    and identical statistics give identical results. Other columns are ignored. Empty input returns
    an empty result.
    """
    return _apply_quality_rules(docs, rules).drop("row_key")


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with all columns.

    Rows with a null or duplicate doc_id are evaluated individually.
    """
    return anti_join_rows(
        docs,
        _apply_quality_rules(docs, rules).filter(~F.col("kept")),
        _quality_row_key(),
    )


def _quality_row_key() -> Column:
    return row_key(_scope_key("lang", "source"))


@staged
def _apply_quality_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    word_count = F.col("n_words")
    base_failed = (word_count < max(rules.min_words, 1)) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * word_count
    )
    features = F.array(
        *(F.expr(expression) / scale for expression, scale in _FEATURES.items())
    )
    keyed_docs = docs.select(
        "doc_id", _quality_row_key(), "lang", "source", coalesce_empty("text")
    )
    stats = stage(compute_text_statistics(keyed_docs))
    stats = stats.withColumns(
        {"base_failed": base_failed, "point": F.when(~base_failed, features)}
    )
    stats = stats.withColumns(
        {"group": _scope_key("lang", "source"), "language": _scope_key("lang")}
    )

    candidates = stats.filter(~base_failed)
    reference_scopes = stage(_select_reference_scopes(candidates, rules.min_group))
    scopes = F.explode(F.array("group", "language", _scope_key())).alias("scope")
    active_scopes = reference_scopes.select("scope").distinct()
    points = stage(
        lookup_join(
            candidates.select(scopes, "point"), active_scopes, "scope", "left_semi"
        )
    )
    estimates = robust_estimates(points, len(_FEATURES), rules.support)

    scored = lookup_join(
        lookup_join(stats, reference_scopes, "group", "left"),
        estimates,
        "scope",
        "left",
    )
    scored = scored.withColumn(
        "distance", F.round(F.sqrt(squared_distance(len(_FEATURES))), 6)
    )
    cutoff = chi_squared_quantile(1 - rules.tail, len(_FEATURES)) ** 0.5
    passes_quality = ~F.col("base_failed") & (F.col("distance") <= cutoff)
    result_columns = ["base_failed", passes_quality.alias("kept"), "distance"]
    return scored.select("doc_id", "row_key", *COUNT_COLUMNS, *result_columns)


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Replace the non-null `text` column with count columns. Words split on ASCII whitespace."""
    normalized_text = F.regexp_replace("text", r"[\x09-\x0D]", " ")
    lines = F.filter(
        F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")
    )
    tokenized = docs.withColumn(
        "words", optimizer_barrier(F.array_remove(F.split(normalized_text, " "), ""))
    )
    tokenized = tokenized.withColumn(
        "hashes", optimizer_barrier(F.transform("words", lambda word: F.xxhash64(word)))
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": _count_characters("#*$%&|<>"),
        "n_capitals": _count_characters(r"\p{Lu}"),
        "n_letters": F.length("text")
        - F.length(F.regexp_replace("text", r"[\p{L}\p{M}]+", "")),
        "n_distinct_words": F.size(F.array_distinct("hashes")),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("words"), F.col("hashes")),
    }
    return tokenized.withColumn("lines", lines).select(
        *(name for name in docs.columns if name != "text"),
        *(count.cast("long").alias(name) for name, count in counts.items()),
    )


def _count_characters(char_class: str) -> Column:
    return F.length(F.regexp_replace("text", f"[^{char_class}]+", ""))


def _count_repeated_words(words: Column, hashes: Column) -> Column:
    """Count the words covered by an n-gram of `WINDOW_WORDS` words that occurs more than once.

    A cheap hash check rules out most texts. The rest are compared on the actual words, sorting the
    n-grams so that duplicates are adjacent.
    """
    ngram_count = F.size(words) - (WINDOW_WORDS - 1)
    starts = F.sequence(F.lit(1), ngram_count)
    ngram_hashes = F.transform(
        starts, lambda start: F.xxhash64(F.slice(hashes, start, WINDOW_WORDS))
    )

    def build_ngram(start: Column) -> Column:
        ngram_text = F.array_join(F.slice(words, start, WINDOW_WORDS), " ")
        return F.struct(ngram_text.alias("text"), start.alias("start"))

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            prev_text, next_text = (
                F.get(ngrams, index + offset)["text"] for offset in (-1, 1)
            )
            return ngram["text"].eqNullSafe(prev_text) | ngram["text"].eqNullSafe(
                next_text
            )

        return F.sort_array(F.filter(ngrams, is_duplicate)["start"])

    def accumulate_coverage(acc: Column, start: Column) -> Column:
        newly_covered = F.least(start - acc["start"], F.lit(WINDOW_WORDS))
        return F.struct(
            start.alias("start"), (acc["words"] + newly_covered).alias("words")
        )

    duplicate_starts = F.transform(
        F.array(F.sort_array(F.transform(starts, build_ngram))), find_duplicate_starts
    )[0]
    initial_state = F.struct(
        F.lit(-WINDOW_WORDS).alias("start"), F.lit(0).alias("words")
    )
    return (
        F.when(ngram_count < 2, 0)
        .when(F.size(F.array_distinct(ngram_hashes)) == ngram_count, 0)
        .otherwise(
            F.aggregate(duplicate_starts, initial_state, accumulate_coverage)["words"]
        )
    )


def _scope_key(*columns: str) -> Column:
    """Build a grouping key from `columns`, or a single global key if none are given."""
    return F.to_json(F.array(*columns).cast("array<string>"))


def _select_reference_scopes(df: DataFrame, min_group: int) -> DataFrame:
    """Map each `group` to the narrowest enclosing `scope` that has enough rows."""
    group_counts = df.groupBy("group", "language").count()
    language_counts = group_counts.groupBy("language").agg(
        F.sum("count").alias("in_language")
    )
    scope = (
        F.when(F.col("count") >= min_group, F.col("group"))
        .when(F.col("in_language") >= min_group, F.col("language"))
        .otherwise(_scope_key())
    )
    return lookup_join(group_counts, language_counts, "language").select(
        "group", scope.alias("scope")
    )
