"""Quality rules with adaptive thresholds per language and source, implemented entirely in Spark SQL."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockwise.functions.numeric import exprs, literal
from flockwise.llm import quantile_sketch
from flockwise.llm.frames import drop_rows, row_key
from flockwise.plans.joins import join_lookup
from flockwise.plans.storage import materialize

_WORD_CHAR_PATTERN = r"[^\x20\x09-\x0D]"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_WINDOW_WORDS = 5
_BASE_FAILED = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"
_INPUT_COLUMNS = "text", "lang", "source"

# Ratios computed from fewer words or lines than this have higher variance, so their outlier bounds are widened.
_MIN_STABLE_COUNT = 50


@dataclass(frozen=True)
class Rule:
    """An outlier rule that fails when a ratio is far above its group's quartiles or, if ``two_sided``, far below.

    ``least_spread`` is a lower bound on the interquartile range, which can be tiny, for example if most ratios are 0.
    """

    name: str
    ratio: str
    least_spread: float
    two_sided: bool = False
    rests_on: str = "n_words"


RULES = (
    Rule("word_length", "word_chars / n_words", 0.3, two_sided=True),
    Rule("symbols", "n_symbols / n_words", 0.02),
    Rule("capitals", "n_capitals / word_chars", 0.03),
    Rule("doubled_words", "n_doubled / n_words", 0.05),
    Rule("repeated_lines", "n_dup_lines / n_lines", 0.08, rests_on="n_lines"),
)


def text_measures(docs: DataFrame) -> DataFrame:
    """Compute full-text metrics for each row of ``docs`` ``(doc_id, text, lang, source)``, treating null text as empty.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and ``n_doubled`` counts words equal to the
    previous word. ``n_repeat_words`` counts words covered by a 5-gram that occurs more than once. ``base_failed``
    flags texts that are too short or repetitive for further evaluation.
    """
    key_columns = ["doc_id", "lang", "source", "row_key"]
    texts = docs.select(
        "doc_id",
        "lang",
        "source",
        row_key(*_INPUT_COLUMNS),
        F.expr("coalesce(text, '') AS text"),
    )
    ngram_sql = ", ".join(f"words[i + {offset}]" for offset in range(_WINDOW_WORDS))
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_lines",
        "n_capitals",
        "n_doubled",
    ]
    # Each array gets its own projection and is referenced twice; otherwise Spark would recompute it for every element.
    return (
        texts.selectExpr(
            *key_columns,
            f"regexp_extract_all(text, r'{_WORD_CHAR_PATTERN}+', 0) AS words",
            f"filter(split(text, '\\n'), line -> line RLIKE r'{_WORD_CHAR_PATTERN}') AS lines",
            f"bigint(regexp_count(text, r'{_SYMBOL_PATTERN}')) AS n_symbols",
            r"bigint(regexp_count(text, r'\p{Lu}')) AS n_capitals",
        )
        .selectExpr(
            "* EXCEPT (words, lines)",
            "bigint(size(words)) AS n_words",
            "bigint(length(array_join(words, ''))) AS word_chars",
            "bigint(size(filter(words, (word, i) -> word = get(words, i - 1)))) AS n_doubled",
            "bigint(size(lines)) AS n_lines",
            "bigint(size(lines) - size(array_distinct(lines))) AS n_dup_lines",
            f"if(size(words) < {_WINDOW_WORDS}, array(), "
            f"transform(sequence(0, size(words) - {_WINDOW_WORDS}), i -> xxhash64({ngram_sql}))) AS windows",
        )
        .selectExpr(
            "* EXCEPT (windows)",
            "if(size(array_distinct(windows)) = size(windows), array(), "
            "sort_array(transform(windows, (h, i) -> named_struct('hash', h, 'start', i)))) AS sorted",
        )
        .selectExpr(
            "* EXCEPT (sorted)",
            "sort_array(filter(sorted, (w, i) -> w.hash IN (get(sorted, i - 1).hash, get(sorted, i + 1).hash)).start)"
            " AS repeats",
        )
        .selectExpr(
            *key_columns,
            *count_columns,
            f"aggregate(transform(repeats, (start, i) -> least({_WINDOW_WORDS}, get(repeats, i + 1) - start)), "
            "0L, (total, covered) -> total + covered) AS n_repeat_words",
        )
        .selectExpr("*", f"{_BASE_FAILED} AS base_failed")
    )


def quality_sketches(metrics: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Build a quantile sketch per language, source and rule. Sketches from several crawls can be combined by union."""
    ratios = ", ".join(f"'{rule.name}', double({rule.ratio})" for rule in rules)
    eligible = metrics.where("NOT base_failed")
    stacked = eligible.selectExpr(
        "lang", "source", f"stack({len(rules)}, {ratios}) AS (rule, ratio)"
    )
    return quantile_sketch.sketch(stacked, ["lang", "source", "rule"], "ratio")


def quality_thresholds(sketches: DataFrame, min_documents: int = 100) -> DataFrame:
    """Return ``(lang, source, rule, low, high, basis)``, the reference quartiles for each language and source.

    A source with fewer than ``min_documents`` in a language falls back to that language's merged sketches, and a
    language with too few falls back to the whole corpus. ``basis`` records which level was used.
    """
    sketches = materialize(sketches)

    def estimate_quartiles(basis: str, *keys: str) -> DataFrame:
        quartiles = quantile_sketch.estimate_quantiles(
            quantile_sketch.merge(sketches, keys), keys, {"low": 0.25, "high": 0.75}
        )
        has_min_docs = "true" if basis == "corpus" else f"n >= {min_documents}"
        return quartiles.selectExpr(
            *keys,
            f"if({has_min_docs}, struct(low, high, '{basis}' AS basis), NULL) AS of_{basis}",
        )

    # A struct join key makes the join null-safe on language.
    language_key = F.struct("lang", "rule").alias("language")
    thresholds = estimate_quartiles("source", "lang", "source", "rule").select(
        "*", language_key
    )
    language_quartiles = estimate_quartiles("language", "lang", "rule").select(
        language_key, "of_language"
    )
    thresholds = thresholds.join(language_quartiles, "language").join(
        estimate_quartiles("corpus", "rule"), "rule"
    )
    resolved = thresholds.selectExpr(
        "lang",
        "source",
        "rule",
        "coalesce(of_source, of_language, of_corpus) AS chosen",
    )
    return resolved.select("lang", "source", "rule", "chosen.*")


def judge_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    *,
    fence: float = 4.0,
    thresholds: DataFrame | None = None,
) -> DataFrame:
    """Return the :func:`text_measures` of every row, plus ``failed_rules`` and the ``kept`` flag.

    A rule fails if its ratio is more than ``fence`` interquartile ranges outside the quartiles for the row's
    language and source, so a clean source loses no rows. A ratio exactly on the bound passes. The quartiles come
    from all of ``docs`` or from stored :func:`quality_thresholds`; no rule fails for a group without thresholds.

    Null or empty text has no words and fails the base rule. A null language or source forms its own group.
    Text is never truncated. Duplicate rows are each counted and get the same result. Other columns are ignored,
    and empty input produces empty output.
    """
    return _evaluate_rules(docs, rules, fence, thresholds).drop("row_key")


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    *,
    fence: float = 4.0,
    thresholds: DataFrame | None = None,
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`judge_quality` keeps, with all their columns."""
    rejected = _evaluate_rules(docs, rules, fence, thresholds).where("NOT kept")
    return drop_rows(docs, row_key(*_INPUT_COLUMNS), rejected.select("row_key"))


def _evaluate_rules(
    docs: DataFrame, rules: Sequence[Rule], fence: float, thresholds: DataFrame | None
) -> DataFrame:
    metrics = materialize(text_measures(docs))
    if thresholds is None:
        thresholds = quality_thresholds(quality_sketches(metrics, rules))
    join_key = F.struct("lang", "source").alias("group")
    quartiles = exprs(
        *(
            f"max(if(rule = '{rule.name}', struct(low, high), NULL)) AS usual_{rule.name}"
            for rule in rules
        )
    )
    joined = join_lookup(
        metrics.select("*", join_key),
        thresholds.groupBy(join_key).agg(*quartiles),
        ["group"],
        "left",
    )
    failures = ", ".join(
        f"if({_outlier_condition_sql(rule, fence)}, '{rule.name}', NULL)"
        for rule in rules
    )
    failed_rules = (
        f"if(base_failed, array(), array_compact(array({failures}))) AS failed_rules"
    )
    evaluated = joined.selectExpr(*metrics.columns, failed_rules)
    return evaluated.selectExpr(
        "*", "NOT base_failed AND size(failed_rules) = 0 AS kept"
    )


def _outlier_condition_sql(rule: Rule, fence: float) -> str:
    low = f"usual_{rule.name}.low"
    high = f"usual_{rule.name}.high"
    iqr = f"greatest({high} - {low}, {literal(rule.least_spread)})"
    margin = f"{literal(fence)} * {iqr} * sqrt(greatest(1, {_MIN_STABLE_COUNT} / {rule.rests_on}))"
    is_high_outlier = f"({rule.ratio}) > {high} + {margin}"
    return (
        f"{is_high_outlier} OR ({rule.ratio}) < {low} - {margin}"
        if rule.two_sided
        else is_high_outlier
    )
