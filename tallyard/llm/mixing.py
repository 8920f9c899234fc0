"""Resample data sources to target weights by entropy balancing, using only DataFrame operations.

Among all per-document sampling rates that meet each source's token target, those closest in KL
divergence to sampling every document once are `min(cap, exp(tilt * size))` (Hainmueller, "Entropy
Balancing for Causal Effects"). The tilts, one per source, minimise the convex dual. They are solved
with Newton's method, using one aggregation per iteration, and the rates are then rounded to integer
copy counts. Neither documents nor sources are collected to the driver.
"""

from collections.abc import Callable, Sequence
from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    exp,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    regexp_count,
    shiftrightunsigned,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tallyard.llm.skew import lookup_join
from tallyard.operators.joins import join_null_safe
from tallyard.operators.numbering import with_row_number
from tallyard.scratch import materialize

MAX_COPIES = 3
TOLERANCE = 1e-6
_MAX_NEWTON_STEPS = 200
_SWAP_CANDIDATES = 256
_SOURCES_PER_FILE = 100_000
_SOURCE_COLUMNS = ("source", "source_size", "source_docs", "target", "tilt")


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace. Null text counts as zero."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast("long")


def compute_doc_sizes(docs: DataFrame, size: Column | None = None) -> DataFrame:
    """Materialize `doc_id`, `source` and `size` in a single scan of the texts.

    `size` defaults to the word count of `text`; null or negative sizes count as zero. Rows are
    deduplicated on id, source and text, with the row count in `repeats` and the hash in `digest`.
    """
    size = word_count("text") if size is None else greatest(size.cast("long"), lit(0))
    sizes = docs.select(
        "doc_id", "source", size.alias("size"), _doc_digest().alias("digest")
    )
    return materialize(
        sizes.groupBy(*sizes.columns).agg(count("*").alias("repeats")), "sizes"
    )


def assign_cyclic_weights(sizes: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` round-robin from `weight_cycle`, in code point order, nulls last."""
    ranked = with_row_number(
        sizes.select("source").distinct(), [], [asc_nulls_last("source")], "nth"
    )
    weight = lit([float(value) for value in weight_cycle])[
        (col("nth") - 1) % len(weight_cycle)
    ]
    return ranked.select("source", weight.alias("weight"))


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
) -> DataFrame:
    """Add `source_size`, `target`, `rate` and `copies` to the result of `compute_doc_sizes`.

    `budget` times the total size is allocated across sources by `weights` (source, weight). Each
    target is capped at `max_copies` times the source's size, and the excess is redistributed. Null
    is treated as a regular source, and a source without a positive weight gets a zero target.

    `copies` is `rate` rounded down or up so that each source is within half a document of its
    target. Sampling is deterministic given `seed` and the rows, so reruns are reproducible and
    duplicate rows get the same number of copies. Empty documents have rate 1 unless their source's
    target is zero or at the cap.
    """
    size_histogram = sizes.groupBy("source", "size").agg(
        F.sum("repeats").alias("n_docs")
    )
    size_histogram = materialize(size_histogram, "size-classes")
    sources = _allocate_targets(size_histogram, weights, budget, max_copies)
    n_files = 1 + sources.count() // _SOURCES_PER_FILE

    def materialize_sources(per_source: DataFrame) -> DataFrame:
        return materialize(per_source.coalesce(n_files), "sources")

    def prioritize_docs(per_source: DataFrame) -> DataFrame:
        return _assign_sampling_priority(
            lookup_join(sizes, per_source, ["source"], "digest"), max_copies, seed
        )

    sources = _solve_dual(
        size_histogram, sources, max_copies, materialize_sources
    ).select(*_SOURCE_COLUMNS)
    for refine_cutoff in (
        _find_cutoff_bucket,
        _find_cutoff_priority,
        _find_cutoff_swaps,
    ):
        cutoffs = materialize_sources(refine_cutoff(prioritize_docs(sources)))
        sources = materialize_sources(join_null_safe(sources, cutoffs, ["source"]))
    is_before_cutoff = coalesce(col("turn") < col("cut"), col("turn").isNotNull())
    is_swapped = coalesce(array_contains("swapped", col("digest")), lit(False))
    copies = (
        floor("rate").cast("int") + (is_before_cutoff != is_swapped).cast("int")
    ).alias("copies")
    return prioritize_docs(sources).select(
        *sizes.columns, "source_size", "target", "rate", copies
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of `docs`, unchanged, according to its `copies` in `plan`."""
    keyed_docs = docs.select(
        "doc_id", _doc_digest().alias("digest"), struct("*").alias("row")
    )
    copy_counts = plan.filter("copies > 0").select("doc_id", "digest", "copies")
    sampled_docs = join_null_safe(
        keyed_docs, copy_counts, ["doc_id", "digest"], "inner"
    )
    return sampled_docs.select("row", explode(array_repeat(lit(0), "copies"))).select(
        "row.*"
    )


def _doc_digest() -> Column:
    return xxhash64("doc_id", isnull("source"), "source", "text")


def _tilted_rate(max_copies: int) -> Column:
    return least(exp(col("tilt") * col("size")), lit(float(max_copies)))


def _allocate_targets(
    size_histogram: DataFrame, weights: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Allocate token targets by water-filling, redistributing the excess from capped sources."""
    size = col("size")
    sources = size_histogram.groupBy("source").agg(
        F.sum(size * col("n_docs")).alias("source_size"),
        F.sum("n_docs").alias("source_docs"),
        F.min(when(size > 0, size)).alias("shortest"),
        F.max(size).alias("longest"),
    )
    source_weights = weights.groupBy("source").agg(
        F.sum(col("weight").cast("double")).alias("weight")
    )
    sources = join_null_safe(sources, source_weights, ["source"])
    sources = materialize(
        sources.withColumn("weight", greatest("weight", lit(0.0))), "sources"
    )

    cap = max_copies * col("source_size")
    tokens_per_weight = 0.0
    while True:
        is_capped = tokens_per_weight * col("weight") >= cap
        total_size, capped_tokens, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, col("weight").cast("decimal(38, 18)"))).cast(
                "double"
            ),
        ).first()
        updated = (
            (budget * total_size - capped_tokens) / uncapped_weight
            if uncapped_weight
            else tokens_per_weight
        )
        if updated <= tokens_per_weight:
            return sources.withColumn(
                "target", least(tokens_per_weight * col("weight"), cap)
            )
        tokens_per_weight = updated


def _solve_dual(
    size_histogram: DataFrame,
    sources: DataFrame,
    max_copies: int,
    materialize_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Add the `tilt` at which each source's expected token count equals its target.

    The dual's gradient is the expected token count minus the target, and its Hessian is diagonal.
    Newton steps use the log of the token count, which is nearly linear in the tilt. A step that
    would leave the interval bracketing the solution falls back to bisection.
    """
    target = col("target")
    tilt = col("tilt")
    tokens = col("tokens")
    log_ratio = F.log(try_divide(target, "source_size"))
    bounds = [try_divide(log_ratio, size_col) for size_col in ("shortest", "longest")]
    initial_values = {
        "tilt": lit(0.0),
        "low": least(*bounds),
        "high": greatest(*bounds),
    }
    columns = [*_SOURCE_COLUMNS, "low", "high"]
    state = materialize_fn(sources.withColumns(initial_values).select(*columns))

    rate = _tilted_rate(max_copies)
    total_size = col("size") * col("n_docs")
    is_uncapped = tilt * col("size") <= log(max_copies)
    is_converged = (
        (target == 0)
        | (target >= max_copies * col("source_size"))
        | (F.abs(tokens - target) <= TOLERANCE * target)
    )
    low = greatest("low", when(tokens < target, tilt))
    high = least("high", when(tokens > target, tilt))
    newton_tilt = tilt + F.log(try_divide(target, tokens)) * try_divide(
        tokens, "curvature"
    )
    next_tilt = when((low < newton_tilt) & (newton_tilt < high), newton_tilt).otherwise(
        (low + high) / 2
    )
    updates = {
        "tilt": when(is_converged, tilt).otherwise(next_tilt),
        "low": low,
        "high": high,
    }
    moments = [
        _exact_sum(total_size * rate).alias("tokens"),
        _exact_sum(when(is_uncapped, total_size * rate * col("size"))).alias(
            "curvature"
        ),
    ]

    for _ in range(_MAX_NEWTON_STEPS):
        aggregated = (
            join_null_safe(size_histogram, state, ["source"], "inner")
            .groupBy(columns)
            .agg(*moments)
        )
        state = materialize_fn(aggregated.withColumns(updates | {"done": is_converged}))
        if state.filter("not done").isEmpty():
            return state
    raise ArithmeticError(f"the tilts did not settle in {_MAX_NEWTON_STEPS} steps")


def _exact_sum(values: Column) -> Column:
    """Sum as decimals so that the result does not depend on row order."""
    return F.sum(values.cast("decimal(38, 10)")).cast("double")


def _assign_sampling_priority(docs: DataFrame, max_copies: int, seed: int) -> DataFrame:
    """Add each document's `rate` and its Pareto sampling priority, `turn` (Rosen).

    Documents get one copy beyond the integer part of their rate, in priority order, until their
    source's target is reached. A larger fractional part tends to rank earlier. Cumulative sums are
    computed over buckets of at most roughly the square root of the source's document count, so
    that no single task processes an entire source.
    """
    rate = (
        when(col("target") == 0, 0.0)
        .when(col("target") >= max_copies * col("source_size"), float(max_copies))
        .otherwise(_tilted_rate(max_copies))
    )
    fraction = col("rate") - floor("rate")
    uniform = (shiftrightunsigned(xxhash64("digest", lit(seed)), 12) + 0.5) / 2**52
    priority = when(
        fraction > 0, F.log(uniform / (1 - uniform)) - F.log(fraction / (1 - fraction))
    )
    return (
        docs.withColumns({"rate": rate, "mass": col("size") * col("repeats")})
        .withColumn("place", priority)
        .withColumn("bucket", floor(col("place") * sqrt("source_docs") / 4))
        .withColumn("turn", when(col("place").isNotNull(), struct("place", "digest")))
    )


def _find_cutoff_bucket(queue: DataFrame) -> DataFrame:
    """Find the bucket where each source reaches its target, and the budget left before it (`room`)."""
    buckets = queue.groupBy("source", "target", "bucket").agg(
        F.sum(floor("rate") * col("mass")).alias("granted"),
        F.sum(when(col("turn").isNotNull(), col("mass")).otherwise(0)).alias("asked"),
    )
    source_window = Window.partitionBy("source")
    preceding_tokens = F.sum("asked").over(source_window.orderBy("bucket")) - col(
        "asked"
    )
    budgets = buckets.withColumn(
        "room", col("target") - F.sum("granted").over(source_window) - preceding_tokens
    )
    over_budget = budgets.filter("asked > room and bucket is not null").groupBy(
        "source"
    )
    return over_budget.agg(
        F.min("bucket").alias("last_bucket"), F.max("room").alias("room")
    )


def _find_cutoff_priority(queue: DataFrame) -> DataFrame:
    """Find each source's first over-budget document, with the `gap` if excluded and `excess` if included."""
    preceding_tokens = F.sum("mass").over(
        Window.partitionBy("source").orderBy("turn")
    ) - col("mass")
    gaps = queue.filter("bucket = last_bucket").withColumn(
        "gap", col("room") - preceding_tokens
    )
    excess = (col("mass") - col("gap")).alias("excess")
    cutoff = F.min(struct(col("turn").alias("cut"), "gap", excess)).alias("first")
    return (
        gaps.filter("mass > gap")
        .groupBy("source")
        .agg(cutoff)
        .select("source", "first.*")
    )


def _find_cutoff_swaps(queue: DataFrame) -> DataFrame:
    """Find, per source, the digests of documents near the cutoff whose selection should be flipped.

    Either short documents after the cutoff are added to fill the gap, or the cutoff document is
    added and short documents before it are removed to offset the excess, whichever ends up closer
    to the target.
    """
    is_removal = col("turn") < col("cut")
    residual = when(is_removal, col("excess")).otherwise(col("gap"))
    distance = F.abs(col("place") - col("cut.place"))
    # A priority interval of unit length contains at most a quarter of a source's documents.
    is_near_cutoff = distance * col("source_docs") / 4 <= _SWAP_CANDIDATES
    overshoots = col("mass") > col("miss")
    candidate = struct(
        overshoots.alias("overshoots"), distance.alias("distance"), "digest", "mass"
    )
    candidate_lists = (
        queue.filter(is_near_cutoff)
        .withColumns({"gives_back": is_removal, "miss": residual})
        .filter("mass > 0 and mass < 2 * miss")
        .groupBy("source", "gives_back", "cut", "gap", "miss")
        .agg(sort_array(collect_list(candidate)).alias("docs"))
    )

    def swap_if_closer(acc: Column, doc: Column) -> Column:
        remaining = acc["miss"] - doc["mass"]
        swapped = array_append(acc["swapped"], doc["digest"])
        updated = struct(remaining.alias("miss"), swapped.alias("swapped"))
        return when(F.abs(remaining) < F.abs(acc["miss"]), updated).otherwise(acc)

    initial_swaps = array_compact(array(when(col("gives_back"), col("cut.digest"))))
    final_state = aggregate(
        "docs", struct("miss", initial_swaps.alias("swapped")), swap_if_closer
    )
    improvements = candidate_lists.withColumn("end", final_state).filter(
        F.abs("end.miss") < col("gap")
    )
    best_swaps = min_by("end.swapped", struct(F.abs("end.miss"), "gives_back"))
    return improvements.groupBy("source").agg(best_swaps.alias("swapped"))
