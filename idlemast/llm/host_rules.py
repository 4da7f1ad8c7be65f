"""Document-level and host-level quality rules, using only built-in DataFrame functions.

If most of a host's documents fail, even those that pass are likely to be low quality. A few failures are weak
evidence, so each host's failure rate is shrunk towards a beta prior fitted across all hosts.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idlemast.llm.frames import NON_WHITESPACE_PATTERN, WORD_PATTERN, let
from idlemast.operators.keyed import join_summary
from idlemast.workspace import materialize

_SYMBOL_PATTERN = r"[#*$%&|<>]"


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for documents and hosts. Percentages are relative to the word or non-blank line count."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_symbol_percent: int = 25
    max_dup_line_percent: int = 50
    max_host_failure_rate: float = 0.5
    # Minimum weight of the prior, in documents, so that a host is never blocked for just one or two failures.
    min_prior_weight: float = 4.0


def compute_text_metrics(text: Column, repeat_window: int = 8) -> Column:
    """Return a struct of counts over the full text. All counts are zero for null text.

    ``n_words`` counts words separated by ASCII whitespace, and ``word_chars`` counts their code points. ``n_symbols``
    counts the characters ``#*$%&|<>``. ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that duplicate an
    earlier line. ``n_repeat_words`` counts words covered by a repeated n-gram of ``repeat_window`` words.
    """
    text = F.coalesce(text, F.lit(""))

    def build_metrics(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words, repeat_window),
        }
        return F.struct(
            *[count.cast("bigint").alias(name) for name, count in counts.items()]
        )

    all_words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(NON_WHITESPACE_PATTERN)
    )
    return let(
        all_words,
        lambda words: let(non_blank_lines, lambda lines: build_metrics(words, lines)),
    )


def evaluate_document_quality(
    docs: DataFrame, host: Column | str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, ``host``, the text metrics, ``failed_rules``, the host quality columns and ``kept`` per row.

    See ``compute_text_metrics`` for the metrics. A document is kept if it passes every rule and its host isn't blocked.
    The rules are ``too_short``, ``repetitive``, ``symbol_heavy`` and ``duplicate_lines``; null or empty text is too
    short. Documents with a null host are unrelated, so only the document rules apply and their host columns are null.
    Duplicate rows are counted and returned separately, and empty input gives empty output. Other columns are ignored.
    Text is read once, in full, and is never shuffled.
    """
    host = F.col(host) if isinstance(host, str) else host
    metrics = F.inline(
        F.array(compute_text_metrics(F.col("text"), rules.repeat_window))
    )
    doc_metrics = docs.select("doc_id", host.alias("host"), metrics).withColumn(
        "failed_rules", _failed_rules(rules)
    )
    doc_quality = materialize(
        doc_metrics.withColumn("row", F.monotonically_increasing_id())
    )
    host_quality = evaluate_host_quality(
        doc_quality.select("host", (F.size("failed_rules") > 0).alias("failed")), rules
    )
    joined = join_summary(
        doc_quality.filter("host IS NOT NULL"),
        host_quality,
        "host",
        "host_docs",
        doc_quality.count(),
        F.col("row"),
    )
    return (
        joined.unionByName(doc_quality.filter("host IS NULL"), allowMissingColumns=True)
        .select(*doc_metrics.columns, *host_quality.columns[1:])
        .withColumn(
            "kept", F.expr("size(failed_rules) = 0 AND host_blocked IS NOT TRUE")
        )
    )


def evaluate_host_quality(
    doc_results: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Aggregate per-document ``host`` and ``failed`` values into one row per non-null host.

    Each row has ``host_docs``, ``host_failures``, the posterior mean ``host_failure_rate``, and ``host_blocked``,
    which is true if that rate exceeds ``rules.max_host_failure_rate``.
    """
    host_counts = materialize(
        doc_results.filter("host IS NOT NULL")
        .groupBy("host")
        .agg(
            F.count("*").alias("host_docs"), F.count_if("failed").alias("host_failures")
        )
    )
    prior_mean, prior_weight = _fit_beta_prior(host_counts, rules.min_prior_weight)
    failure_rate = (F.col("host_failures") + prior_mean * prior_weight) / (
        F.col("host_docs") + prior_weight
    )
    return host_counts.withColumns(
        {
            "host_failure_rate": failure_rate,
            "host_blocked": failure_rate > rules.max_host_failure_rate,
        }
    )


def _fit_beta_prior(host_counts: DataFrame, min_weight: float) -> tuple[float, float]:
    """Estimate the prior's mean and weight (in documents) with the beta-binomial method of moments.

    Hosts are weighted equally so that one very large host can't dominate the prior. If the variance between hosts
    is no greater than sampling noise, the prior's weight equals the total document count.
    """
    failure_rate = F.col("host_failures") / F.col("host_docs")
    mean, variance, sampling_noise, total_docs = host_counts.agg(
        F.avg(failure_rate),
        F.var_samp(failure_rate),
        F.avg(1 / F.col("host_docs")),
        F.sum("host_docs"),
    ).first()
    if variance is None or not 0 < mean < 1 or sampling_noise == 1:
        return mean or 0.0, min_weight
    correlation = (variance / (mean * (1 - mean)) - sampling_noise) / (
        1 - sampling_noise
    )
    return mean, max(1 / max(correlation, 1 / (total_docs + 1)) - 1, min_weight)


def _failed_rules(rules: QualityRules) -> Column:
    failure_conditions = {
        "too_short": F.col("n_words") < rules.min_words,
        "repetitive": 100 * F.col("n_repeat_words")
        > rules.max_repeat_percent * F.col("n_words"),
        "symbol_heavy": 100 * F.col("n_symbols")
        > rules.max_symbol_percent * F.col("n_words"),
        "duplicate_lines": 100 * F.col("n_dup_lines")
        > rules.max_dup_line_percent * F.col("n_lines"),
    }
    return F.array_compact(
        F.array(
            *[F.when(condition, name) for name, condition in failure_conditions.items()]
        )
    )


def _count_repeated_words(words: Column, window_size: int) -> Column:
    """Count the words covered by a repeated sliding window. Windows are sorted only if the text has a duplicate."""

    def count_covered_words(windows: Column) -> Column:
        indexed_windows = F.transform(
            windows,
            lambda window, start: F.struct(
                window.alias("window"), start.alias("start")
            ),
        )
        covered_count = let(
            F.sort_array(indexed_windows),
            lambda sorted_windows: let(
                _repeated_window_starts(sorted_windows), union_length
            ),
        )
        return F.when(
            F.size(F.array_distinct(windows)) < F.size(windows), covered_count
        )

    def union_length(starts: Column) -> Column:
        lengths = F.transform(
            starts,
            lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(window_size)),
        )
        return F.aggregate(lengths, F.lit(0), lambda acc, length: acc + length)

    starts = F.sequence(F.lit(1), F.size(words) - window_size + 1)
    all_windows = F.transform(
        starts, lambda start: F.concat_ws(" ", F.slice(words, start, window_size))
    )
    return F.coalesce(
        F.when(F.size(words) > window_size, let(all_windows, count_covered_words)),
        F.lit(0),
    )


def _repeated_window_starts(sorted_windows: Column) -> Column:
    """Return the start positions of duplicate windows in ascending order, by comparing adjacent sorted windows."""

    def is_duplicate(entry: Column, index: Column) -> Column:
        prev_entry = F.get(sorted_windows, index - 1)
        next_entry = F.get(sorted_windows, index + 1)
        return (entry["window"] == prev_entry["window"]) | (
            entry["window"] == next_entry["window"]
        )

    return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])
