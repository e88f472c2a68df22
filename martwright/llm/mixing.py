"""Temperature sampling: resample the sources of a corpus towards more uniform token shares.

A source's weight is its token share raised to an exponent, then normalized. An exponent of 1 keeps
the original shares and 0 weights all sources equally. Bisection finds the exponent for the target.

Each source is then sampled up to its token budget. Its documents are hashed into blocks, which are
reshuffled every epoch. The last epoch is truncated when the budget is reached. Only the cutoffs
are joined to the documents, and no step moves a whole source into a single task. All document
processing runs in Spark SQL.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    regexp_count,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from martwright.llm.columns import WORD_PATTERN, unique_column_name, text_or_empty
from martwright.llm.execution import materialize
from martwright.operators.ranking import add_running_total

_BISECTION_STEPS = 50
_KEY_RANGE = 2.0**64


@dataclass(frozen=True)
class MixTarget:
    """Mixing target: flatten source shares to `entropy` times the entropy of uniform shares.

    Flattening stops early if any source would exceed `max_epochs` epochs. `budget` is the output
    token count as a multiple of the corpus token count.
    """

    entropy: float = 0.95
    max_epochs: float = 4.0
    budget: float = 1.0

    def __post_init__(self) -> None:
        if not (0 <= self.entropy <= 1 and 0 < self.budget <= self.max_epochs):
            raise ValueError(
                "The entropy must lie in [0, 1] and the budget in (0, max_epochs]"
            )

    def exponent(self, sources_by_size: Mapping[int, int]) -> float:
        """Solve for the exponent, given a map from positive token count to number of sources."""
        total_tokens = _power_sum(sources_by_size, 1)
        target_entropy = self.entropy * math.log(_power_sum(sources_by_size, 0))

        def is_below_target_entropy(exponent: float) -> bool:
            normalizer = _power_sum(sources_by_size, exponent)
            weights = (
                (size**exponent / normalizer, count)
                for size, count in sources_by_size.items()
            )
            return (
                -math.fsum(count * w * math.log(w) for w, count in weights)
                < target_entropy
            )

        def is_within_max_epochs(exponent: float) -> bool:
            max_token_weight = min(sources_by_size) ** (exponent - 1) / _power_sum(
                sources_by_size, exponent
            )
            return max_token_weight * self.budget * total_tokens <= self.max_epochs

        return max(_bisect(is_below_target_entropy), _bisect(is_within_max_epochs))


def compute_source_budgets(
    source_sizes: DataFrame, target: MixTarget = MixTarget()
) -> DataFrame:
    """Add each source's `weight` and token `budget` to a DataFrame of `source` and `tokens`.

    Sources without tokens are dropped. The bisection collects one row per distinct size, which is
    fewer than sqrt(2 N) rows for a corpus of N tokens, regardless of the number of sources.
    """
    source_sizes = source_sizes.filter(col("tokens") > 0)
    sources_by_size = dict(source_sizes.groupBy("tokens").count().collect()) or {1: 1}
    exponent = target.exponent(sources_by_size)
    weight = F.pow("tokens", exponent) / _power_sum(sources_by_size, exponent)
    budget = F.round(weight * target.budget * _power_sum(sources_by_size, 1)).cast(
        "long"
    )
    return source_sizes.withColumns({"weight": weight, "budget": budget})


def mix_sources(
    docs: DataFrame,
    target: MixTarget = MixTarget(),
    tokens: Column | None = None,
    block_tokens: int = 1 << 16,
    seed: int = 0,
    output_columns: tuple[str, str] = ("epoch", "position"),
) -> DataFrame:
    """Return each row once per epoch that samples it, with its zero-based `epoch` and `position`.

    Sorting by `position` (0 to 1) interleaves the blocks of all sources evenly. `tokens` is a row's
    token count and defaults to its word count; null and negative counts are treated as 0. Each
    source's total is within half a document of its budget.

    Null is treated as a separate source. Null and empty texts are sampled normally unless their
    source has no tokens at all. Rows with the same source, id and text are sampled as one document,
    null ids are allowed, and texts are never truncated. Empty input gives empty output. Existing
    columns named in `output_columns` are replaced; all others pass through.
    """
    token_count = (
        regexp_count(text_or_empty(), lit(WORD_PATTERN)) if tokens is None else tokens
    )
    # A struct is never null, so wrapping the source makes the join key null-safe.
    source = struct("source")
    doc_hash = xxhash64(lit(seed), "source", "doc_id", "text")
    doc_sizes = materialize(
        docs.select(
            source.alias("source"),
            doc_hash.alias("draw"),
            greatest(token_count.cast("long"), lit(0)).alias("size"),
        )
    )
    source_sizes = materialize(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("tokens"))
    )
    schedule = compute_source_budgets(source_sizes, target).select(
        "source",
        ceil(col("tokens") / block_tokens).alias("blocks"),
        expr("budget DIV tokens").alias("full_epochs"),
        (col("budget") % col("tokens")).alias("rest"),
    )

    plan_column = unique_column_name(docs, "plan")
    plans = materialize(_with_epoch_cutoffs(doc_sizes, schedule, seed)).select(
        struct("*").alias(plan_column)
    )
    plan, (epoch, position) = col(plan_column), output_columns
    full_epochs = plan["full_epochs"]
    block = pmod(doc_hash, plan["blocks"])
    last_epoch_key = _block_shuffle_key(source, block, full_epochs, seed)
    in_last_epoch = (last_epoch_key < plan["stop_turn"]) | (
        (last_epoch_key == plan["stop_turn"]) & (doc_hash <= plan["stop_draw"])
    )
    n_epochs = when(in_last_epoch, full_epochs + 1).otherwise(full_epochs)
    progress = col(epoch) + _normalize_shuffle_key(
        _block_shuffle_key(source, block, col(epoch), seed)
    )
    return (
        docs.join(plans, source == plan["source"])
        .withColumn(epoch, explode(when(n_epochs > 0, sequence(lit(0), n_epochs - 1))))
        .withColumn(
            position,
            try_divide(
                progress, full_epochs + _normalize_shuffle_key(plan["stop_turn"])
            ),
        )
        .drop(plan_column)
    )


def _with_epoch_cutoffs(
    doc_sizes: DataFrame, schedule: DataFrame, seed: int
) -> DataFrame:
    """Add the cutoff block of each source's last epoch and the last document sampled from it."""
    block = pmod("draw", "blocks")
    shuffle_key = _block_shuffle_key(col("source"), block, col("full_epochs"), seed)
    keyed_docs = doc_sizes.join(schedule, "source").select(
        "source", shuffle_key.alias("turn"), "draw", "size"
    )
    block_sizes = materialize(
        keyed_docs.groupBy("source", "turn").agg(F.sum("size").alias("size"))
    )

    block_offsets = add_running_total(block_sizes, "size", ["source", "turn"])
    block_offsets = materialize(
        block_offsets.withColumn("before", col("running") - col("size"))
    )
    source_offsets = block_offsets.groupBy("source").agg(F.min("before").alias("start"))
    cutoff_blocks = materialize(
        block_offsets.join(
            materialize(schedule.join(source_offsets, "source")), "source"
        )
        .withColumn("left", col("start") + col("rest") - col("before"))
        .filter((col("left") >= 0) & (col("left") < col("size")))
        .select("source", "turn", "blocks", "full_epochs", "left")
    )

    # Each window partition holds only one block. A document is sampled if over half of it fits.
    cutoff_docs = keyed_docs.join(cutoff_blocks, ["source", "turn"]).groupBy(
        *cutoff_blocks.columns, "draw"
    )
    running_total = F.sum("size").over(Window.partitionBy("source").orderBy("draw"))
    return (
        cutoff_docs.agg(F.sum("size").alias("size"))
        .withColumn("fits", 2 * running_total - col("size") < 2 * col("left"))
        .groupBy("source", "blocks", "full_epochs", col("turn").alias("stop_turn"))
        .agg(F.max(when(col("fits"), col("draw"))).alias("stop_draw"))
    )


def _block_shuffle_key(
    source: Column, block: Column, epoch: Column, seed: int
) -> Column:
    """Return the sort key that permutes a source's blocks for the given epoch."""
    return xxhash64(lit(seed), source, block, epoch)


def _normalize_shuffle_key(shuffle_key: Column) -> Column:
    return shuffle_key / _KEY_RANGE + 0.5


def _power_sum(sources_by_size: Mapping[int, int], exponent: float) -> float:
    return math.fsum(count * size**exponent for size, count in sources_by_size.items())


def _bisect(predicate: Callable[[float], bool]) -> float:
    """Return the smallest value in [0, 1] that satisfies a monotonic predicate, or 1 if none does."""
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_STEPS):
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return high
