"""Uncertainty estimates for the endorsement effect that allow for within-station correlation."""

import math
import warnings
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    grouping,
    lit,
    pmod,
    posexplode,
    sqrt,
    when,
    xxhash64,
)

from tallyard.model.fitting import Model, NotEstimableError, UnsettledEstimateWarning
from tallyard.model.frame import PREDICTORS, ModelFrame, is_valid_outcome
from tallyard.model.variants import filter_parties_with_votes, try_fit_model
from tallyard.operators.joins import join_null_safe
from tallyard.operators.tables import create_local_dataframe
from tallyard.scratch import materialize

N_REPLICATES = 200

# Replicates without a finite estimate are redrawn. Cap total draws at this multiple of the target.
_MAX_DRAW_FACTOR = 3
_BUCKET_TOTALS_SCHEMA = "bucket bigint, totals array<bigint>"


def compute_clustered_errors(
    frame: ModelFrame, cells: DataFrame, model: Model
) -> DataFrame:
    """Compute sandwich standard errors of the effect, clustered by station and by municipality.

    Only one diagonal entry of the sandwich estimator is needed, so each row's score vector is first
    projected onto the effect's row of the covariance matrix. This shuffles one scalar per cluster.
    """
    effect, std_error = model.effect()
    projection = model.fit.covariance[model.design.terms.index("endorsed")]
    slot_cols = {
        "share": model.fitted_share(),
        "pull": model.design.weighted_sum(projection),
    }
    influence = col("pull") * (col("votes") - col("share") * col("bureau_votes"))
    cluster_by = when(grouping("bureau_id") == 0, "bureau").otherwise("gemeente")
    return (
        _select_model_rows(frame, cells.withColumns(slot_cols), *slot_cols)
        .groupBy("bureau_id", "gemeente_id")
        .agg(F.sum(influence).alias("influence"))
        .groupingSets([["bureau_id"], ["gemeente_id"]], "bureau_id", "gemeente_id")
        .agg(cluster_by.alias("cluster_by"), F.sum("influence").alias("influence"))
        .groupBy("cluster_by")
        .agg(
            count("*").alias("n_clusters"),
            lit(effect).alias("effect"),
            lit(std_error).alias("model_error"),
            sqrt(F.sum(col("influence") ** 2)).alias("clustered_error"),
        )
    )


def bootstrap_effect(
    frame: ModelFrame,
    cells: DataFrame,
    model: Model,
    n_replicates: int = N_REPLICATES,
    seed: int = 0,
) -> DataFrame:
    """Bootstrap the effect's standard error and 95% interval by resampling stations.

    Each replicate samples exactly as many stations as there are, with replacement. The draws are
    determined by the station ids and `seed`, so partitioning and task retries do not affect them.
    All replicates are aggregated in one pass. A replicate without a finite estimate, which only
    occurs with very few stations, is redrawn with a warning. Raises NotEstimableError if most
    replicates have no finite estimate.
    """
    keyed_cells = cells.where("n_rows > 0").withColumn("cell", xxhash64(*PREDICTORS))
    model_rows = _select_model_rows(frame, keyed_cells, "cell")
    stations = materialize(model_rows.select("bureau_id").distinct(), "stations")
    knots = model.design.knots

    def fit_replicate(replicate: pd.DataFrame) -> pd.DataFrame:
        refitted = try_fit_model(filter_parties_with_votes(replicate), knots)
        return pd.DataFrame(
            {"effect": [refitted.effect()[0] if refitted else math.nan]}
        )

    def sample_finite_effects(n_requested: int, offset: int) -> list[float]:
        draws = resample_stations(stations, n_requested, (seed, offset))
        # The data is small but each fit is expensive, so repartition explicitly for parallelism.
        n_partitions = min(
            n_requested, cells.sparkSession.sparkContext.defaultParallelism
        )
        effects_df = (
            _aggregate_replicate_cells(
                join_null_safe(model_rows, draws, ["bureau_id"]), n_requested
            )
            .join(keyed_cells.select("cell", *PREDICTORS).distinct(), "cell")
            .repartition(n_partitions, "replicate")
            .groupBy("replicate")
            .applyInPandas(fit_replicate, "effect double")
        )
        return [row.effect for row in effects_df.dropna().collect()]

    effects, n_drawn = [], 0
    while n_missing := n_replicates - len(effects):
        if n_drawn + n_missing > _MAX_DRAW_FACTOR * n_replicates:
            raise NotEstimableError(
                f"only {len(effects)} of {n_drawn} replicates have an estimate"
            )
        effects += sample_finite_effects(n_missing, offset=n_drawn)
        n_drawn += n_missing
    if n_drawn > n_replicates:
        message = f"{n_drawn - n_replicates} replicates had no finite estimate and were drawn again"
        warnings.warn(message, UnsettledEstimateWarning, stacklevel=2)

    effect_stats = np.std(sorted(effects), ddof=1), *np.percentile(effects, [2.5, 97.5])
    return create_local_dataframe(
        cells.sparkSession,
        [(model.effect()[0], stations.count(), len(effects), *effect_stats)],
        "effect double, n_stations bigint, n_replicates int, "
        "std_error double, effect_low double, effect_high double",
    )


def resample_stations(
    stations: DataFrame, n_replicates: int, seed: Sequence[int]
) -> DataFrame:
    """Add `draws` to distinct `bureau_id` rows: the station's sample count, one byte per replicate.

    The counts are multinomial and sampled in two stages: first across roughly sqrt(n_stations)
    hash buckets, then within each bucket.
    """
    n_stations = stations.count()
    bucket = pmod(xxhash64("bureau_id"), lit(math.isqrt(n_stations) + 1))
    bucketed = stations.withColumn("bucket", bucket)
    buckets, sizes = np.array(sorted(bucketed.groupBy("bucket").count().collect())).T
    totals = np.random.default_rng(seed).multinomial(
        n_stations, sizes / n_stations, n_replicates
    )
    totals_df = create_local_dataframe(
        stations.sparkSession, zip(buckets, totals.T), _BUCKET_TOTALS_SCHEMA
    )

    def sample_bucket(
        stations_pdf: pd.DataFrame, totals_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        rng = np.random.default_rng([*seed, 1 + totals_pdf.bucket[0]])
        counts = rng.multinomial(
            totals_pdf.totals[0], np.full(len(stations_pdf), 1 / len(stations_pdf))
        )
        draws = [column.tobytes() for column in counts.astype(np.uint8).T]
        return (
            stations_pdf.sort_values("bureau_id")
            .drop(columns="bucket")
            .assign(draws=draws)
        )

    cogrouped = bucketed.groupBy("bucket").cogroup(totals_df.groupBy("bucket"))
    draws_df = cogrouped.applyInPandas(sample_bucket, "bureau_id string, draws binary")
    return materialize(draws_df, "draws")


def _select_model_rows(frame: ModelFrame, cells: DataFrame, *columns: str) -> DataFrame:
    return frame.rows_with(cells.where("n_rows > 0"), *columns).where(
        is_valid_outcome()
    )


def _aggregate_replicate_cells(df: DataFrame, n_replicates: int) -> DataFrame:
    """Sum votes and trials per replicate and `cell`, without exploding input rows by replicate."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(lambda: np.zeros((2, n_replicates)))
        for batch in batches:
            pdf = batch.drop_columns("draws").to_pandas()
            encoded = batch["draws"].dictionary_encode()
            draws = np.frombuffer(b"".join(encoded.dictionary.to_pylist()), np.uint8)
            draws = draws.reshape(-1, n_replicates).astype(float)
            draw_indices = encoded.indices.to_numpy()
            counts = pdf[["votes", "bureau_votes"]].to_numpy(float)
            for cell, row_indices in pdf.groupby("cell").indices.items():
                sums[cell] += counts[row_indices].T @ draws[draw_indices[row_indices]]
        if sums:
            votes, trials = np.array(list(sums.values()), np.int64).swapaxes(0, 1)
            yield pa.record_batch(
                {"cell": list(sums), "votes": [*votes], "trials": [*trials]}
            )

    return (
        df.select("draws", "cell", "votes", "bureau_votes")
        .mapInArrow(
            aggregate_partition,
            "cell bigint, votes array<bigint>, trials array<bigint>",
        )
        .select(
            "cell", posexplode(arrays_zip("votes", "trials")).alias("replicate", "sums")
        )
        .groupBy("replicate", "cell")
        .agg(F.sum("sums.votes").alias("votes"), F.sum("sums.trials").alias("trials"))
        .where(col("trials") > 0)
    )
