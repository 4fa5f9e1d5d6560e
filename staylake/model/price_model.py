"""The booking-price model: feature encoding, random-forest training, scoring, storage.

Inputs are the numeric booking attributes, standardized by the training mean
and population deviation (a missing value encodes as the mean, 0), followed
by one-hot categories with every training level in sorted order; a level not
seen in training (or a null) encodes as all zeros. The whole encoding is part
of the stored ``PipelineModel``, so a reloaded model scores raw feature rows.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, field

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.config import SHUFFLE_CLEANUP_CONF
from staylake.model.forest import Forest, Inputs, Rules, grow_forest, store_rows, whole_trees, with_predictions
from staylake.plans.mart import CATEGORICAL_INPUTS, NUMERIC_INPUTS, TARGET

PREDICTION = "predicted_price"
FEATURES = "features"
ROWS_AT_ONCE = 16_000_000
# More forests side by side keep no more cores busy, but the driver plans and tracks the jobs of each.
FORESTS_AT_ONCE = 4


@dataclass
class ForestParams:
    """Random-forest settings; the defaults are the production model's."""
    num_trees: int = 200
    max_depth: int = 15
    min_instances_per_node: int = 2
    min_instances_to_split: int = 5
    max_bins: int = 32
    seed: int = 42
    # Training rows per partition, and the most that a node may have to be grown by one task.
    rows_per_partition: int = 150_000
    # The trees are held as this many forests, on any cluster and for any input.
    forests: int = 8


@dataclass
class ModelConfig:
    """Column names stored with the model so that scoring needs nothing else."""
    numeric: list[str] = field(default_factory=lambda: list(NUMERIC_INPUTS))
    categorical: list[str] = field(default_factory=lambda: list(CATEGORICAL_INPUTS))
    target: str = TARGET

    @property
    def combined(self) -> list[str]:
        return [*self.numeric, *self.categorical]


def _standardize_stage(train: DataFrame, numeric: list[str], categorical: list[str]) -> SQLTransformer:
    """Z-scores with the training mean and population deviation, fixed into a SQL stage.

    A constant column keeps scale 1, like a zero-variance column in common
    scalers. Category columns are turned into text for the indexers.
    """
    aggs = []
    for c in numeric:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n_{c}"), F.sum(x).alias(f"x_{c}"), F.sum(x * x).alias(f"xx_{c}")]
    row = train.agg(*aggs).first()
    exprs = []
    for c in numeric:
        # Sums of whole numbers are exact, so they don't depend on the order of the rows.
        n = row[f"n_{c}"] or 1
        mean = (row[f"x_{c}"] or 0.0) / n
        sd = max((row[f"xx_{c}"] or 0.0) / n - mean * mean, 0.0) ** 0.5
        sd = sd if sd > 1e-9 * abs(mean) else 1.0
        exprs.append(f"coalesce((CAST(`{c}` AS DOUBLE) - ({mean!r})) / ({sd!r}), 0.0) AS `{c}__z`")
    exprs += [f"CAST(`{c}` AS STRING) AS `{c}__s`" for c in categorical]
    return SQLTransformer(statement=f"SELECT *, {', '.join(exprs)} FROM __THIS__")


def encoding_stages(train: DataFrame, config: ModelConfig) -> list:
    indexer = StringIndexer(inputCols=[f"{c}__s" for c in config.categorical],
                            outputCols=[f"{c}__idx" for c in config.categorical],
                            stringOrderType="alphabetAsc", handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}__idx" for c in config.categorical],
                            outputCols=[f"{c}__oh" for c in config.categorical], dropLast=True)
    assembler = VectorAssembler(inputCols=[f"{c}__z" for c in config.numeric]
                                + [f"{c}__oh" for c in config.categorical], outputCol=FEATURES)
    return [_standardize_stage(train, config.numeric, config.categorical), indexer, encoder, assembler]


@dataclass
class PriceModel:
    """A fitted price model: the input encoding and the forest's trees.

    The trees may be held as several forests grown side by side; a forest
    predicts the mean over its trees, so the model predicts the tree-count
    weighted mean of its forests, which is the mean over all its trees.
    """
    encoder: PipelineModel
    forests: list
    config: ModelConfig

    @property
    def tree_counts(self) -> list[int]:
        return [f.getNumTrees for f in self.forests]


def _split_trees(total: int, parts: int) -> list[int]:
    base, extra = divmod(total, parts)
    return [base + (1 if i < extra else 0) for i in range(parts) if base + (1 if i < extra else 0) > 0]


def fit_price_model(train: DataFrame, config: ModelConfig | None = None,
                    params: ForestParams | None = None) -> PriceModel:
    """Fits the encoding, then grows the forest on the encoded training rows (target as double).

    Training rows are laid out in partitions of about ``rows_per_partition``
    rows, by their values alone, so that any order of the rows gives the same model. The trees are grown as ``forests`` smaller forests over the same
    cached rows, with seeds ``seed``, ``seed + 1``, ... Together they are one
    forest of ``num_trees`` trees. The number of cores only decides how many of
    them grow at once.
    """
    config = config or ModelConfig()
    params = params or ForestParams()
    spark = train.sparkSession
    labelled = train.withColumn("_label", F.col(config.target).cast("double"))
    n = labelled.count()
    parts = max(1, -(-n // params.rows_per_partition))
    values = [*config.combined, "_label"]
    rows = labelled.repartition(parts, *values).sortWithinPartitions(*values).persist()
    data, before = None, spark.conf.get(SHUFFLE_CLEANUP_CONF, "false")
    try:
        encoder = Pipeline(stages=encoding_stages(rows, config)).fit(rows)
        data = store_rows(encoder.transform(rows), FEATURES, "_label", len(config.numeric), [len(x) for x in _labels(encoder)], params.max_bins)
        sizes = _split_trees(params.num_trees, params.forests)
        rules = Rules(params.max_depth, params.min_instances_to_split, params.min_instances_per_node, params.rows_per_partition)
        # Every tree's sample is shuffled, so large inputs grow fewer forests at once, and their shuffle files go as soon as they are read.
        spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
        with ThreadPoolExecutor(max_workers=max(1, min(len(sizes), FORESTS_AT_ONCE, ROWS_AT_ONCE // data.distinct))) as pool:
            forests = list(pool.map(lambda i: grow_forest(data, sizes[i], params.seed + i, rules), range(len(sizes))))
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, before)
        if data is not None:
            data.release()
        rows.unpersist()
    return PriceModel(encoder, forests, config)


def score(model: PriceModel, rows: DataFrame) -> DataFrame:
    """Adds ``predicted_price``, the mean over all trees; the encoding's helper columns are dropped.

    Walking hundreds of deep trees is the expensive part of scoring, so the rows
    are first spread over the cluster's cores, or over the session's shuffle
    partitions if those are more. Rows with equal inputs go to the same task,
    which walks the trees once for all of them.
    """
    spark = rows.sparkSession
    spread = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    out = model.encoder.transform(rows.repartition(spread, *model.config.combined))
    out = with_predictions(out, model.forests, FEATURES, PREDICTION)
    helpers = [c for c in out.columns if "__" in c or c == FEATURES]
    return out.drop(*helpers)


def _labels(encoder: PipelineModel) -> list:
    return next(s for s in encoder.stages if hasattr(s, "labelsArray")).labelsArray


def feature_names(model: PriceModel) -> list[str]:
    """Names of the encoded inputs: numeric names, then ``column_level`` per one-hot slot."""
    names = list(model.config.numeric)
    for c, labels in zip(model.config.categorical, _labels(model.encoder)):
        names += [f"{c}_{label}" for label in labels]
    return names


def feature_importance(model: PriceModel) -> list[tuple[str, float]]:
    """(feature, impurity importance) sorted by importance descending, ties by name.

    Each forest's importances average its trees' normalized importances, so the
    tree-count weighted mean over forests is the average over all trees.
    """
    counts = model.tree_counts
    total = float(sum(counts))
    weights = None
    for forest, c in zip(model.forests, counts):
        w = forest.importances * (c / total)
        weights = w if weights is None else weights + w
    norm = float(weights.sum()) or 1.0
    pairs = list(zip(feature_names(model), [float(w) / norm for w in weights]))
    return sorted(pairs, key=lambda p: (-p[1], p[0]))


def importance_frame(spark: SparkSession, model: PriceModel) -> DataFrame:
    return spark.createDataFrame(feature_importance(model), "feature string, importance double")


def save_model(model: PriceModel, path: str) -> None:
    """Stores the encoding, every forest and the column configuration under ``path``."""
    spark = SparkSession.getActiveSession()

    def save(i: int) -> None:
        if i < 0:
            model.encoder.write().overwrite().save(f"{path}/encoder")
        else:
            model.forests[i].rows().write.mode("overwrite").parquet(f"{path}/forest_{i}")

    with ThreadPoolExecutor(max_workers=4) as pool:
        list(pool.map(save, range(-1, len(model.forests))))
    inputs = model.forests[0].inputs
    cfg = {**asdict(model.config), "combined": model.config.combined, "forests": [[f.getSeed(), f.getNumTrees] for f in model.forests],
           "thresholds": [t.tolist() for t in inputs.thresholds], "levels": inputs.levels}
    spark.createDataFrame([(json.dumps(cfg),)], "config string").coalesce(1) \
        .write.mode("overwrite").text(f"{path}/config")


def load_encoder(path: str) -> PipelineModel:
    """The input encoding of a stored model, without its trees."""
    return PipelineModel.load(f"{path}/encoder")


def load_model(spark: SparkSession, path: str) -> PriceModel:
    cfg = json.loads(spark.read.text(f"{path}/config").first()[0])
    config = ModelConfig(numeric=cfg["numeric"], categorical=cfg["categorical"], target=cfg["target"])
    inputs = Inputs([np.array(t) for t in cfg["thresholds"]], cfg["levels"])
    forests = [Forest(spark, whole_trees(spark.read.parquet(f"{path}/forest_{i}"), inputs).toArrow(), inputs, seed) for i, (seed, _) in enumerate(cfg["forests"])]
    return PriceModel(load_encoder(path), forests, config)
