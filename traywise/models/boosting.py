"""The chain-wide demand model: gradient-boosted trees, trained on all stores' rows."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, xxhash64

from traywise.models.binned_trees import Tree, bin_edges, boost
from traywise.operators.features import LABEL

_MIN_BINNING_SAMPLE_ROWS = 10_000

# Every tree level launches one task per partition, and that fixed overhead dominates small tasks.
_MIN_ROWS_PER_TASK = 1_500_000
_MAX_ROWS_PER_TASK = 4_000_000


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for squared-loss boosting with shrinkage and no subsampling."""

    n_trees: int = 100
    max_depth: int = 3
    learning_rate: float = 0.1
    seed: int = 42
    max_bins: int = 128


class BoostedTrees(
    Transformer, HasInputCols, DefaultParamsReadable, DefaultParamsWritable
):
    """A pipeline stage that adds the sum of its trees' outputs as a ``prediction`` column."""

    trees = Param(Params._dummy(), "trees", "each tree's splits and leaf values")
    settings = Param(
        Params._dummy(), "settings", "the settings that the trees were grown with"
    )

    def getTrees(self) -> list[Tree]:
        return [Tree(*tree) for tree in self.getOrDefault(self.trees)]

    def getMaxDepth(self) -> int:
        return self.getOrDefault(self.settings)["max_depth"]

    @property
    def getNumTrees(self) -> int:
        return len(self.getTrees())

    def _transform(self, df: DataFrame) -> DataFrame:
        trees = self.getTrees()

        @arrow_udf("double")
        def predict(*features: pa.Array) -> pa.Array:
            columns = [feature.to_numpy(zero_copy_only=False) for feature in features]
            if np.isnan(columns).any():
                raise ValueError("The features to score must not be null or NaN")
            return pa.array(sum(tree.predict(columns) for tree in trees))

        return df.withColumn("prediction", predict(*_as_doubles(*self.getInputCols())))


def fit_model(
    df: DataFrame,
    features: Sequence[str],
    settings: BoostingSettings = BoostingSettings(),
    core_fraction: float = 1.0,
) -> PipelineModel:
    """Fit a pipeline that predicts the label from ``features`` and stores the feature names.

    Every tree is trained on all rows. Only the bin edges come from a sample, of ``max_bins``
    squared rows and at least 10,000. Rows are sampled, partitioned and sorted by a hash of their
    values, so the model does not depend on input order or partitioning. ``df`` is read three times,
    so pass a checkpoint or a stored table. For concurrent fits, ``core_fraction`` is the fraction
    of the cluster's cores that each should use.
    """
    if settings.n_trees < 1 or settings.max_depth < 0 or settings.max_bins < 2:
        raise ValueError(
            "A model needs a tree, two bins and a depth that is not negative"
        )
    if not 0 < settings.learning_rate <= 2:
        raise ValueError("The learning rate must be above 0 and at most 2")
    n_rows = df.count()
    if n_rows == 0:
        raise ValueError("There are no rows to train on")
    cores = math.ceil(df.sparkSession.sparkContext.defaultParallelism * core_fraction)
    columns = _as_doubles(*features, LABEL)
    sample_size = max(settings.max_bins**2, _MIN_BINNING_SAMPLE_ROWS)
    sample = _sample_by_hash(df, columns, sample_size, n_rows, settings.seed)
    edges = [bin_edges(sample[name].to_numpy(), settings.max_bins) for name in features]
    partitioned_df = df.repartition(_task_count(n_rows, cores), *df.columns).select(
        columns
    )
    partitioned_df = partitioned_df.sortWithinPartitions(
        xxhash64(*partitioned_df.columns)
    )
    trees = boost(
        partitioned_df,
        edges,
        settings.n_trees,
        settings.max_depth,
        settings.learning_rate,
    )
    return _as_pipeline(trees, features, settings)


def truncate_model(model: PipelineModel, n_trees: int) -> PipelineModel:
    """Return a model with only the first ``n_trees`` trees, as if training had stopped there."""
    stage = model.stages[-1]
    if not 1 <= n_trees <= stage.getNumTrees:
        raise ValueError(f"The number of trees must be from 1 to {stage.getNumTrees}")
    settings = replace(
        BoostingSettings(**stage.getOrDefault(stage.settings)), n_trees=n_trees
    )
    return _as_pipeline(stage.getTrees()[:n_trees], feature_names(model), settings)


def fit_and_score(
    known: DataFrame,
    scoring_df: DataFrame,
    features: Sequence[str],
    settings: BoostingSettings,
) -> DataFrame:
    """Train on ``known`` and score ``scoring_df``. Return no rows if ``known`` is empty."""
    if known.isEmpty():
        return scoring_df.limit(0).withColumn("prediction", lit(0.0))
    return score(fit_model(known, features, settings), scoring_df)


def feature_names(model: PipelineModel) -> list[str]:
    """Return the model's input columns, in training order."""
    return model.stages[0].getInputCols()


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add the model's ``prediction`` to each row."""
    missing = [name for name in feature_names(model) if name not in df.columns]
    if missing:
        raise ValueError(
            f"The input lacks features that the model needs: {', '.join(missing)}"
        )
    return model.transform(df).select(*df.columns, "prediction")


def errors_by_tree_count(model: PipelineModel, df: DataFrame) -> list[float]:
    """Return the mean absolute error on ``df`` after each boosting iteration."""
    trees = model.stages[-1].getTrees()

    def sum_batch_errors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *columns, labels = (
                column.to_numpy(zero_copy_only=False) for column in batch.columns
            )
            staged_predictions = accumulate(tree.predict(columns) for tree in trees)
            errors = [
                np.abs(predicted - labels).sum() for predicted in staged_predictions
            ]
            row_counts = [len(batch)] * len(trees)
            yield pa.record_batch(
                {"tree": np.arange(len(trees)), "error": errors, "n_rows": row_counts}
            )

    test_df = df.select(_as_doubles(*feature_names(model), LABEL))
    batch_errors_df = test_df.mapInArrow(
        sum_batch_errors, "tree long, error double, n_rows long"
    )
    mae_df = batch_errors_df.groupBy("tree").agg(F.sum("error") / F.sum("n_rows"))
    return [mae for _, mae in sorted(mae_df.collect())]


def save_model(model: PipelineModel, model_dir: str) -> None:
    """Save the model with its settings and feature names, overwriting any existing model."""
    model.write().overwrite().save(f"{model_dir}/demand_model")


def load_model(model_dir: str) -> PipelineModel:
    """Load the model saved by :func:`save_model`."""
    return PipelineModel.load(f"{model_dir}/demand_model")


def _sample_by_hash(
    df: DataFrame, columns: list[Column], sample_size: int, n_rows: int, seed: int
) -> pa.Table:
    """Collect ``columns`` for the ``sample_size`` rows with the smallest hashes.

    A plain top-k would send that many rows from every partition to a single task. To avoid that,
    pre-filter to the hash range expected to contain twice the sample size, and fall back to ranking
    all rows only if it contains too few.
    """
    row_hash = xxhash64(lit(seed), *df.columns)

    def collect_top_k(candidates_df: DataFrame) -> pa.Table:
        return (
            candidates_df.orderBy(row_hash).limit(sample_size).select(columns).toArrow()
        )

    if 2 * sample_size < n_rows:
        sample = collect_top_k(
            df.filter(row_hash < 2**64 * 2 * sample_size // n_rows - 2**63)
        )
        if len(sample) == sample_size:
            return sample
    return collect_top_k(df)


def _task_count(n_rows: int, cores: int) -> int:
    """Return the task count. Above ``cores``, use full waves so cores don't idle at each level."""
    waves = math.ceil(n_rows / (_MAX_ROWS_PER_TASK * cores))
    return min(math.ceil(n_rows / _MIN_ROWS_PER_TASK), waves * cores)


def _as_pipeline(
    trees: list[Tree], features: Sequence[str], settings: BoostingSettings
) -> PipelineModel:
    stage = BoostedTrees()
    stage.set(stage.inputCols, list(features))
    stage.set(stage.trees, trees)
    stage.set(stage.settings, asdict(settings))
    return PipelineModel([stage])


def _as_doubles(*names: str) -> list[Column]:
    return [col(name).cast("double").alias(name) for name in names]
