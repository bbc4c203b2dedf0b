"""Mix data sources according to target weights.

The budget is allocated across sources by weight. Each source contributes as many full epochs as
fit within its target. The remainder is filled by weighted sampling without replacement (Efraimidis
and Spirakis, 2006): each document gets an exponential sort key scaled by its quality, and documents
are selected in key order until their cumulative size reaches the target.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    floor,
    get,
    greatest,
    isnull,
    least,
    lit,
    log,
    log1p,
    map_from_arrays,
    nanvl,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from tablewright.llm.documents import repeat_rows, row_hash, replicate_documents
from tablewright.llm.expressions import hash_exponential, symbol_count, extract_words
from tablewright.operators.joins import join_group_aggregates
from tablewright.operators.ordered import (
    OrderedRows,
    group_sum,
    add_row_numbers,
    running_sum,
)
from tablewright.session import checkpoint

MAX_EPOCHS = 3
MIN_QUALITY = 0.01

# Width of a band in log(key) space, before dividing by the square root of the source's row count.
_BAND_WIDTH = 8

# A function that adds a ``weight`` column to a DataFrame of ``source`` and ``source_size``.
Weights = Callable[[DataFrame], DataFrame]


def weights_by_name(weights: Mapping[str, float], default: float = 0.0) -> Weights:
    """Assign weights by source name, using ``default`` for unlisted and null sources."""

    def add_weights(sources: DataFrame) -> DataFrame:
        names = lit(list(weights)).cast("array<string>")
        values = lit([float(weight) for weight in weights.values()]).cast(
            "array<double>"
        )
        mapped_weight = try_element_at(map_from_arrays(names, values), "source")
        return sources.withColumn(
            "weight", coalesce(mapped_weight, lit(float(default)))
        )

    return add_weights


def cyclic_weights(pattern: Sequence[float]) -> Weights:
    """Assign weights by cycling ``pattern`` over the sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        flagged = sources.withColumn("unnamed", isnull("source"))
        ranked = add_row_numbers(flagged, ["unnamed", "source"], "rank", start=0)
        weight = get(
            lit([*map(float, pattern)]), (col("rank") % len(pattern)).cast("int")
        )
        return ranked.select(*sources.columns, weight.alias("weight"))

    return add_weights


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float | None = None,
    max_epochs: int = MAX_EPOCHS,
    size: Column | None = None,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document from each ``source`` to include in the mix.

    ``size`` defaults to the word count, and ``budget`` to the total corpus size. ``quality``
    defaults to :func:`text_quality_weight`; values that are null, NaN or below ``MIN_QUALITY`` are
    set to ``MIN_QUALITY``. Each target is capped at ``max_epochs`` times the source's size, and the
    excess is redistributed to the other sources. Documents are never split, so a source can miss
    its target by up to half a document.

    Returns one row per input row with ``doc_id``, ``source``, ``size``, ``quality``,
    ``source_size``, ``target``, ``copies``, ``taken`` (size times copies) and ``row_hash``.

    A null source is treated as its own source. Null or empty texts have size 0 and are never
    selected. Sampling keys are derived from ``seed``, the id and the text. Duplicate rows are
    counted separately, and each gets its own key.
    """
    text_words = extract_words("text")
    size = F.size(text_words) if size is None else size
    quality = (
        text_quality_weight(col("text"), text_words) if quality is None else quality
    )
    quality_or_zero = nanvl(quality.cast("double"), lit(0.0))
    doc_stats = docs.select(
        "doc_id",
        "source",
        greatest(size.cast("long"), lit(0)).alias("size"),
        greatest(quality_or_zero, lit(MIN_QUALITY)).alias("quality"),
        xxhash64(lit(seed), col("doc_id").cast("long"), "text").alias("draw"),
        row_hash(docs),
    )
    # Number duplicate rows so they can be distinguished regardless of partitioning.
    numbered = checkpoint(
        repeat_rows(doc_stats.groupBy(doc_stats.columns).count(), "count")
    )
    sources = checkpoint(
        numbered.groupBy("source").agg(
            F.sum("size").alias("source_size"), count("*").alias("source_rows")
        )
    )
    targets = allocate_budget(checkpoint(weights(sources)), budget, max_epochs)

    sort_key = hash_exponential(col("quality"), col("draw").bitwiseXOR(col("repeat")))
    keyed = numbered.withColumn("key", sort_key).drop("repeat")
    cumulative = _with_running_size(
        join_group_aggregates(keyed, targets, ["source"], "source_rows")
    )
    full_epochs = floor(try_divide("target", "source_size"))
    remainder = col("target") - full_epochs * col("source_size")
    is_sampled = col("running_size") - col("size") / 2 < remainder
    copies = when(col("size") > 0, full_epochs + is_sampled.cast("long")).otherwise(0)
    return cumulative.select(
        "doc_id",
        "source",
        "size",
        "quality",
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * col("size")).alias("taken"),
        "row_hash",
    )


def mix_sources(docs: DataFrame, weights: Weights, **options) -> DataFrame:
    """Build the mixed corpus by replicating rows as planned by :func:`plan_mix` with ``options``."""
    return replicate_documents(docs, plan_mix(docs, weights, **options))


def text_quality_weight(text: Column, words: Column) -> Column:
    """Return a weight of at most 1 that penalises repetitive or symbol-heavy text.

    Lexical diversity uses Herdan's C, which unlike the plain type-token ratio is not biased
    against long texts.
    """
    diversity = try_divide(log1p(F.size(array_distinct(words))), log1p(F.size(words)))
    return diversity * (1 - try_divide(symbol_count(text), F.size(words)))


def allocate_budget(
    sources: DataFrame, budget: float | None, max_epochs: int
) -> DataFrame:
    """Add each source's ``target``: its ``weight`` times a common scale, capped at its size limit.

    This is a water-filling allocation. Sources with the highest limit-to-weight ratio reach their
    limit last. Assuming that only the first k are uncapped gives a candidate scale for each k, and
    the largest candidate is the solution. If the budget exceeds the combined limits, every source
    with a positive weight is allocated its limit.
    """
    if budget is None:
        budget = sources.agg(F.sum("source_size")).first()[0] or 0
    limit = col("source_size") * max_epochs
    weight = col("weight")
    weighted = sources.where(weight > 0).withColumn("tightness", -limit / weight)
    cumulative = OrderedRows.of(weighted, ["tightness", "source"]).add(
        free_weight=running_sum(weight),
        free_limits=running_sum(limit),
        limits=group_sum(limit),
    )
    uncapped_budget = budget - (col("limits") - col("free_limits"))
    scale = (
        cumulative.rows.agg(F.max(uncapped_budget / col("free_weight"))).first()[0]
        or 0.0
    )
    target = when(weight > 0, least(weight * scale, limit.cast("double"))).otherwise(
        0.0
    )
    return sources.withColumn("target", target)


def _with_running_size(df: DataFrame) -> DataFrame:
    """Add ``running_size``, the cumulative document size per source ordered by ``key``.

    Avoids sorting a whole source in a single task. The keys are exponentially distributed, so
    equal-width bands of log(key) split n documents into about sqrt(n) bands, none much larger than
    sqrt(n). Each band is sorted independently and offset by the total size of the preceding bands.
    """
    band_number = floor(log("key") * sqrt("source_rows") / _BAND_WIDTH).alias("number")
    banded = df.withColumn("band", struct("source", band_number))
    band_sizes = banded.groupBy("band").agg(F.sum("size").alias("size"))
    band_end = F.sum("size").over(
        Window.partitionBy("band.source").orderBy("band.number")
    )
    band_offsets = band_sizes.select("band", (band_end - col("size")).alias("start"))
    band_window = Window.partitionBy("band").orderBy("key", "row_hash")
    band_cumsum = F.sum("size").over(
        band_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return banded.join(band_offsets, "band").withColumn(
        "running_size", col("start") + band_cumsum
    )
