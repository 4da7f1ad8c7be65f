"""Mix data sources according to target weights, with exact word counts.

Each source gets a word budget. Its documents are sorted by a seeded hash, which gives a reproducible random order, and
sampled in that order over as many epochs as it takes to fill the budget. Running sums are computed in
range-partitioned blocks, so even a very large source is spread across many tasks.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idlemast.llm.frames import (
    NON_WHITESPACE_PATTERN,
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    pack_document_columns,
)
from idlemast.operators.keyed import first_per_group, join_summary
from idlemast.operators.ordered import with_row_number, with_running_sums
from idlemast.workspace import materialize


@dataclass(frozen=True)
class MixtureConfig:
    """Configuration of the target data mixture.

    ``weights`` is either a mapping from source to weight, which excludes unlisted sources, or a sequence assigned
    round-robin to the sources in code point order, nulls last. The total budget is ``scale`` times the corpus word
    count. Each source is capped at ``max_epochs`` times its own word count, and any shortfall is redistributed to
    the other sources by weight, up to their caps.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    scale: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        values = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not values or min(values) < 0 or self.scale < 0 or self.max_epochs < 1:
            raise ValueError(
                "A mixture needs weights, no negative weight or scale, and at least one epoch."
            )


def plan_mix(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size`` in words, ``source_size``, ``target`` and ``taken`` for each row.

    ``taken`` is the number of words sampled from the row across all epochs. Within a source it sums to the rounded
    target, and at most one row is truncated. Null text has size 0, and a null source is treated like any other source.
    Duplicate rows are counted and returned separately. Long text is counted in full, and empty input gives empty
    output. Other columns are ignored, and text is never shuffled.
    """
    return _build_mix_plan(docs, config).drop("draw", "docs", "epochs")


def mix_sources(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Build the mixture described by ``plan_mix``, with one row per sampled copy of a document and all its columns.

    ``epoch`` numbers a document's copies from 0 and replaces any existing column of that name. The document at a
    source's cutoff is truncated after its last sampled word. Documents with no words are dropped. Rows with the same
    id, source and text are treated as duplicates of one document. Each row's copy count comes from comparing its hash
    with its source's cutoff, so text isn't shuffled unless there are too many sources to broadcast.
    """
    plan = _build_mix_plan(docs, config).filter("size > 0")
    source_key = F.struct("source").alias("origin")
    cutoffs = (
        plan.groupBy(source_key, "docs", "epochs", "draw", "size")
        .agg(F.sum("taken").alias("taken"), F.sum("size").alias("words"))
        .filter("taken < (epochs + 1) * words")
        .groupBy("origin", "docs", "epochs")
        .agg(F.min(F.struct("draw", "size", "taken")).alias("cut"))
    )
    hashed_docs = docs.filter(F.col("text").rlike(NON_WHITESPACE_PATTERN)).select(
        source_key, _sampling_hash(config), *pack_document_columns(docs)
    )
    with_cutoffs = join_summary(
        hashed_docs, cutoffs, "origin", "docs", docs.count(), F.col("draw")
    )
    full_docs = with_cutoffs.filter("draw <> cut.draw").selectExpr(
        "doc", "epochs + int(draw < cut.draw) AS copies"
    )
    full_copies = full_docs.filter("copies > 0").selectExpr(
        "doc", "explode(sequence(0L, copies - 1)) AS epoch"
    )

    word_limit = F.expr("int(least(cut.taken - epoch * cut.size, cut.size))")
    truncated_text = F.array_join(
        F.slice(
            F.split(
                "doc.text", f"(?<={NON_WHITESPACE_PATTERN})(?={WHITESPACE_PATTERN})"
            ),
            1,
            word_limit,
        ),
        "",
    )
    text = F.when(word_limit < F.col("cut.size"), truncated_text).otherwise(
        F.col("doc.text")
    )
    cutoff_copies = (
        first_per_group(
            with_cutoffs.filter("draw = cut.draw AND cut.taken > 0"),
            ["origin"],
            ["tie"],
        )
        .withColumn(
            "epoch", F.expr("explode(sequence(0L, (cut.taken - 1) div cut.size))")
        )
        .select(F.col("doc").withField("text", text), "epoch")
    )
    doc_with_epoch = F.col("doc").withField("epoch", F.col("epoch")).alias("doc")
    return full_copies.union(cutoff_copies).select(doc_with_epoch).select("doc.*")


def compute_source_targets(sources: DataFrame, config: MixtureConfig) -> DataFrame:
    """Add a ``target`` word count to ``sources``, which has one row per ``source`` with its ``source_size``.

    Targets are allocated by water-filling: each is the source's weight times a common level, limited by its cap.
    Sources reach their caps in order of cap-to-weight ratio. Assuming that the first k are capped never overestimates
    the level, and the correct k gives it exactly, so the level is the maximum over all k. Any number of sources is supported.
    """
    weighted = _with_source_weights(sources, config.weights).withColumn(
        "cap", F.col("source_size") * config.max_epochs
    )
    order_by = [F.try_divide("cap", "weight").asc_nulls_last(), "source"]
    cumulative = with_running_sums(
        weighted, [], order_by, {"caps": F.col("cap"), "weights": F.col("weight")}
    )
    total_budget = F.col("caps_total") / config.max_epochs * config.scale
    candidate_level = F.try_divide(
        total_budget - F.expr("caps - cap"), F.expr("weights_total - weights + weight")
    )
    level = (
        cumulative.filter("weight > 0").agg(F.max(candidate_level)).first()[0] or 0.0
    )
    return weighted.select(
        *sources.columns, F.least(F.col("weight") * level, "cap").alias("target")
    )


def _build_mix_plan(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    word_count = F.regexp_count(
        F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN)
    ).cast("bigint")
    row_id = F.monotonically_increasing_id().alias("row")
    doc_sizes = materialize(
        docs.select(
            "doc_id", "source", _sampling_hash(config), word_count.alias("size"), row_id
        )
    )
    sources = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("docs")
    )
    # Wrap the join key in a struct to make the join null-safe.
    source_key = F.struct("source").alias("origin")
    targets = compute_source_targets(sources, config).select(
        source_key, "docs", "source_size", "target"
    )
    # The row id only breaks ties between duplicate rows, and allows a block boundary to fall between them.
    cumulative = with_running_sums(
        doc_sizes, ["source"], ["draw", "doc_id", "row"], {"through": F.col("size")}
    )
    partial_epoch_words = (
        "least(size, greatest(budget % source_size - (through - size), 0))"
    )
    sampled_words = F.expr(f"if(size = 0, 0L, epochs * size + {partial_epoch_words})")
    return (
        join_summary(
            cumulative.select("*", source_key),
            targets,
            "origin",
            "docs",
            doc_sizes.count(),
            F.col("row"),
        )
        .withColumn("budget", F.round("target").cast("bigint"))
        .withColumn("epochs", F.expr("budget div greatest(source_size, 1)"))
        .select(
            "doc_id",
            "source",
            "draw",
            "docs",
            "epochs",
            "size",
            "source_size",
            "target",
            sampled_words.alias("taken"),
        )
    )


def _sampling_hash(config: MixtureConfig) -> Column:
    return F.xxhash64(F.lit(config.seed), "doc_id", "text").alias("draw")


def _with_source_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_cases = [
            F.when(F.col("source").eqNullSafe(source), float(weight))
            for source, weight in weights.items()
        ]
        return materialize(
            sources.withColumn("weight", F.coalesce(*weight_cases, F.lit(0.0)))
        )
    weight_index = ((F.col("place") - 1) % len(weights)).cast("int")
    ranked = with_row_number(sources, [], [F.asc_nulls_last("source")])
    return materialize(
        ranked.select(
            *sources.columns,
            F.lit(list(map(float, weights)))[weight_index].alias("weight"),
        )
    )
