"""Jobs that train a single model and return either recommendations or training metrics.

Unless noted otherwise, a model is trained on the history bookings and scores the *cases*: the
requests, plus the held-out bookings with their labels removed.
"""

import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from functools import partial, reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType

from shortlist.functions.lists import format_ranked_list, list_position
from shortlist.functions.vectors import top_k_classes
from shortlist.models.adaboost import AdaBoostModel, fit_adaboost
from shortlist.models.batch_forest import MIN_LEAF_ROWS, BatchForest
from shortlist.models.boosted_model import BoostedModel
from shortlist.models.boosting import fit_boosted_trees
from shortlist.models.boosting_params import BoostingParams
from shortlist.models.random_forest import RandomForest, fit_random_forest
from shortlist.models.training import DEFAULT_BINS, Model
from shortlist.operators.binning import Bins, fit_bins
from shortlist.operators.features import (
    KIND,
    PLACE_POSITIONS,
    FeatureBuilder,
    union_searches,
)
from shortlist.operators.metrics import map_at_k
from shortlist.operators.splits import (
    BATCH_LINES,
    Split,
    assign_batches,
    holdout_split,
    stratified_split,
)
from shortlist.plans.affinity import export_affinity, write_affinity
from shortlist.plans.features import booking_examples
from shortlist.schema import (
    CLUSTER,
    CLUSTERS,
    DOUBLE,
    FEATURES,
    ID,
    INT,
    IS_BOOKING,
    LINE_NO,
    LONG,
    OUTCOMES,
    PROBS,
    TEXT,
    struct_of,
)
from shortlist.session import cached, run_concurrently, create_local_df
from shortlist.sources.folders import replace_folder
from shortlist.sources.outputs import Outputs
from shortlist.sources.probability_store import ProbabilityStore
from shortlist.sources.tables import describe_tables, read_table

__all__ = [
    "adaboost_recommendations",
    "adaboost_rounds",
    "boosted_recommendations",
    "boosting_learning_curve",
    "forest_depth_search",
    "forest_growth_curve",
    "forest_recommendations",
    "random_forest_holdout",
]

HISTORY = "history"
HOLDOUT = "holdout"
REQUEST = "request"

FEATURE_TABLE = struct_of(
    kind=TEXT, id=LONG, hotel_cluster=INT, features=ArrayType(DOUBLE)
)
LEARNING_CURVE = struct_of(
    round_no=INT, train_map=DOUBLE, valid_map=DOUBLE, is_best=BooleanType()
)
DEPTH_SEARCH = struct_of(
    max_depth=INT,
    min_leaf=INT,
    trees=INT,
    depth=INT,
    leaves=LONG,
    holdout_map=DOUBLE,
    is_best=BooleanType(),
)
TRIED_DEPTHS = (8, 16, 0)
TRIED_LEAF_ROWS = (1, 20)


@dataclass(frozen=True)
class ModelSettings:
    """Hyperparameters for the three models.

    The forest adds one tree per batch, and each tree increases the cost of scoring a request. On a
    very large log, `max_batches` caps that cost at the expense of training on only part of history.

    `max_depth` and `min_leaf_rows` apply to every forest, and a depth of 0 means unlimited. If it
    is None, per-batch trees are unlimited and a forest fitted on all bookings uses a default depth.
    """

    batch_lines: int = BATCH_LINES
    max_batches: int | None = None
    boosting: BoostingParams = BoostingParams()
    stumps: int = 10
    max_depth: int | None = None
    min_leaf_rows: int = MIN_LEAF_ROWS

    def forest_shape(self) -> dict[str, int | None]:
        """Return the settings that must not change when a saved forest resumes training."""
        return {
            name: getattr(self, name)
            for name in ("batch_lines", "max_depth", "min_leaf_rows")
        }


@dataclass(frozen=True)
class TrainingData:
    """The `history` log lines, and a single `features` table for their bookings and the cases."""

    history: DataFrame
    features: DataFrame
    _bins: dict[int, Bins] = field(default_factory=dict, init=False, compare=False)
    _bins_lock: threading.Lock = field(
        default_factory=threading.Lock, init=False, compare=False
    )

    def examples(self) -> DataFrame:
        """Return the history bookings as labelled training examples."""
        bookings = self.features.filter(F.col(KIND) == HISTORY)
        return bookings.select(F.col(ID).alias(LINE_NO), CLUSTER, FEATURES)

    def bins(self, n_bins: int = DEFAULT_BINS) -> Bins:
        """Return the bins for `examples`, fitted once per `n_bins` and shared across trainers."""
        with self._bins_lock:
            if n_bins not in self._bins:
                self._bins[n_bins] = fit_bins(self.examples(), n_bins)
            return self._bins[n_bins]

    def cases(self, kind: str) -> DataFrame:
        """Return `id` and `features` for the cases of the given kind."""
        return self.features.filter(F.col(KIND) == kind).select(ID, FEATURES)


def union_scoring_cases(split: Split, requests: DataFrame | None = None) -> DataFrame:
    """Union the held-out bookings, minus their outcome columns, with `requests` if given."""
    holdout = union_searches(holdout=split.bookings.holdout.drop(*OUTCOMES))
    return (
        holdout
        if requests is None
        else holdout.unionByName(union_searches(request=requests))
    )


def write_features(
    out: Outputs,
    split: Split,
    cases: DataFrame,
    affinity: DataFrame,
    destinations: DataFrame,
) -> TrainingData:
    """Build and write the features for the history bookings and `cases` in a single pass."""
    searches = union_searches(history=split.bookings.history).unionByName(cases)
    features = FeatureBuilder(affinity, destinations).build(searches, ID, KIND, CLUSTER)
    return TrainingData(
        split.history, out.table("features", features, partition_by=[KIND])
    )


def train_forest(
    out: Outputs, data: TrainingData, settings: ModelSettings
) -> BatchForest | RandomForest:
    """Grow the saved forest, falling back to one tree on all bookings if no batch is complete."""
    forest = _fit_batch_forest(out, data, settings)
    if forest.tree_count:
        return forest
    depth = settings.max_depth or 0
    single_tree = fit_random_forest(data.examples(), 1, depth, settings.min_leaf_rows)
    with replace_folder(out.spark, out.path("single_tree_model")) as path:
        single_tree.save(out.spark, path)
    return single_tree


def train_boosting(out: Outputs, data: TrainingData, settings: ModelSettings) -> Model:
    """Fit boosted trees with early stopping, and save the best model and the learning curve."""
    return _fit_boosted_trees(
        out, data.examples(), settings.boosting, data.bins(settings.boosting.n_bins)
    )[0]


def train_adaboost(out: Outputs, data: TrainingData, settings: ModelSettings) -> Model:
    """Fit the AdaBoost stumps and save them."""
    model = fit_adaboost(data.examples(), settings.stumps, bins=data.bins())
    out.table("adaboost_model", model.to_frame(out.spark).coalesce(1))
    return model


TRAINERS: dict[str, Callable[[Outputs, TrainingData, ModelSettings], Model]] = {
    "forest": train_forest,
    "boosting": train_boosting,
    "adaboost": train_adaboost,
}


def load_models(out: Outputs) -> dict[str, Model]:
    """Load the models saved by `TRAINERS`, keyed by name."""
    forest = _open_batch_forest(out)
    read_parquet = out.spark.read.parquet
    if not forest.tree_count:
        forest = RandomForest.load(out.spark, out.path("single_tree_model"))
    return {
        "forest": forest,
        "boosting": BoostedModel.from_frame(read_parquet(out.path("boosting_model"))),
        "adaboost": AdaBoostModel.from_frame(read_parquet(out.path("adaboost_model"))),
    }


def train_and_publish(
    out: Outputs,
    data: TrainingData,
    name: str,
    kinds: Sequence[str],
    settings: ModelSettings,
) -> None:
    """Train the named model, store its probabilities per kind of case, and write `NAME_lists`."""
    model = TRAINERS[name](out, data, settings)

    def publish(kind: str) -> None:
        store = _open_probability_store(out, kind)
        store.write(model.transform(data.cases(kind)), name)
        if kind == REQUEST:
            top_clusters = top_k_classes(F.col(PROBS)).alias(CLUSTERS)
            with cached(store.read([name]).select(ID, top_clusters)) as lists:
                out.lists(f"{name}_lists", lists)

    run_concurrently(out.spark, *(partial(publish, kind) for kind in kinds))


def read_probabilities(
    out: Outputs, models: Sequence[str], kinds: Sequence[str]
) -> DataFrame:
    """Read the probabilities stored by `train_and_publish`: `id`, `model`, `probs` and `kind`."""
    tables = (
        _open_probability_store(out, kind).read(models).withColumn(KIND, F.lit(kind))
        for kind in kinds
    )
    return reduce(lambda left, right: left.unionByName(right), tables)


def forest_recommendations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Train a random forest with one tree per history batch, and rank clusters for every case."""
    out = Outputs(spark, out_dir, "forest_recommendations")
    _open_batch_forest(out).clear()
    return _recommend(out, data_dir, "forest", settings)


def boosted_recommendations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Train gradient-boosted trees with early stopping, and rank clusters for every case."""
    out = Outputs(spark, out_dir, "boosted_recommendations")
    return _recommend(out, data_dir, "boosting", settings)


def adaboost_recommendations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Train multiclass AdaBoost with decision stumps, and rank clusters for every case."""
    out = Outputs(spark, out_dir, "adaboost_recommendations")
    return _recommend(out, data_dir, "adaboost", settings)


def random_forest_holdout(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Train a standard random forest on all history bookings, and score the held-out bookings."""
    data, cases = _prepare_labelled_holdout(
        Outputs(spark, out_dir, "random_forest_holdout"), data_dir
    )
    scored = fit_whole_forest(data.examples(), settings).transform(cases)
    return with_top_five(
        scored.select(LINE_NO, F.col(CLUSTER).alias("true_cluster"), PROBS)
    )


def fit_whole_forest(examples: DataFrame, settings: ModelSettings) -> RandomForest:
    """Fit a standard random forest on all `examples`, using the tree limits in `settings`."""
    depth = settings.max_depth
    leaf_rows = settings.min_leaf_rows
    return fit_random_forest(examples, max_depth=depth, min_leaf_rows=leaf_rows)


def forest_depth_search(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Grid-search the forest's depth and leaf size, and flag trials with the best holdout MAP@5.

    All trials share one feature table. No trials run if there are no history bookings.
    """
    out = Outputs(spark, out_dir, "forest_depth_search")
    data, cases = _prepare_labelled_holdout(out, data_dir)
    metric = map_at_k(list_position(top_k_classes(F.col(PROBS)), F.col(CLUSTER)))

    def run_trial(depth: int, leaf_rows: int) -> tuple:
        trial_out = Outputs(
            spark, out.path(f"depth_{depth}_leaf_{leaf_rows}"), "forest_depth_search"
        )
        _open_batch_forest(trial_out).clear()
        model = train_forest(
            trial_out, data, replace(settings, max_depth=depth, min_leaf_rows=leaf_rows)
        )
        return (
            depth,
            leaf_rows,
            *model.size(),
            model.transform(cases).agg(metric).first()[0],
        )

    param_grid = (
        [] if data.examples().isEmpty() else product(TRIED_DEPTHS, TRIED_LEAF_ROWS)
    )
    trials = run_concurrently(
        spark, *(partial(run_trial, *params) for params in param_grid)
    )
    best_score = max((score for *_, score in trials if score is not None), default=-1)
    return create_local_df(
        spark, [(*row, row[-1] == best_score) for row in trials], DEPTH_SEARCH
    )


def forest_growth_curve(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Train the forest incrementally, and return its holdout MAP@5 after each batch.

    Given the `out_dir` of an interrupted run on the same input, resumes from the saved forest.
    """
    out = Outputs(spark, out_dir, "forest_growth_curve")
    table_metadata = describe_tables(spark, data_dir, "search_log", "destinations")
    out.claim({**table_metadata, **settings.forest_shape()})
    data, cases = _prepare_labelled_holdout(out, data_dir)
    curve = _fit_batch_forest(out, data, settings).growth_curve(cases)
    return curve.select("batch_no", "bookings", "accepted", "trees", "holdout_map")


def boosting_learning_curve(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Fit boosted trees on all log bookings, and return training and validation MAP@5 by round."""
    out = Outputs(spark, out_dir, "boosting_learning_curve")
    examples = out.table("training_features", booking_examples(spark, data_dir))
    return _fit_boosted_trees(out, examples, settings.boosting)[1]


def adaboost_rounds(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Fit AdaBoost on all log bookings, and return each stump with its weighted error."""
    out = Outputs(spark, out_dir, "adaboost_rounds")
    examples = out.table("training_features", booking_examples(spark, data_dir))
    stumps = fit_adaboost(examples, settings.stumps).to_frame(spark)
    return out.table("adaboost_model", stumps.coalesce(1)).drop("votes")


def with_top_five(scored: DataFrame) -> DataFrame:
    """Add `hotel_cluster`: the top five clusters by `probs`, formatted as a string."""
    return scored.withColumn(CLUSTER, format_ranked_list(top_k_classes(F.col(PROBS))))


def _recommend(
    out: Outputs, data_dir: str, name: str, settings: ModelSettings
) -> DataFrame:
    split = holdout_split(read_table(out.spark, data_dir, "search_log"))
    cases = union_scoring_cases(
        split, read_table(out.spark, data_dir, "search_requests")
    )
    destinations = read_table(out.spark, data_dir, "destinations")
    affinity = write_affinity(out, split.history)
    data, _ = run_concurrently(
        out.spark,
        lambda: write_features(out, split, cases, affinity, destinations),
        lambda: export_affinity(out, affinity),
    )
    kinds = (REQUEST, HOLDOUT)
    train_and_publish(out, data, name, kinds, settings)
    return with_top_five(read_probabilities(out, [name], kinds).select(KIND, ID, PROBS))


def _prepare_labelled_holdout(
    out: Outputs, data_dir: str
) -> tuple[TrainingData, DataFrame]:
    """Return training data without requests, and the held-out bookings with features and labels."""
    split = holdout_split(read_table(out.spark, data_dir, "search_log"))
    cases = union_searches(holdout=split.bookings.holdout)
    destinations = read_table(out.spark, data_dir, "destinations")
    data = write_features(
        out, split, cases, write_affinity(out, split.history), destinations
    )
    labelled = data.features.filter(F.col(KIND) == HOLDOUT)
    return data, labelled.select(F.col(ID).alias(LINE_NO), CLUSTER, FEATURES)


def _open_batch_forest(out: Outputs) -> BatchForest:
    return BatchForest(out.spark, out.path("forest_model"))


def _fit_batch_forest(
    out: Outputs, data: TrainingData, settings: ModelSettings
) -> BatchForest:
    forest = _open_batch_forest(out)
    lines = data.history.select(LINE_NO, IS_BOOKING, CLUSTER)
    limits = settings.max_batches, settings.min_leaf_rows, settings.max_depth
    with cached(assign_batches(lines, settings.batch_lines)) as batched:
        forest.grow(batched, data.examples(), *limits)
    return forest


def _fit_boosted_trees(
    out: Outputs, examples: DataFrame, params: BoostingParams, bins: Bins | None = None
) -> tuple[Model, DataFrame]:
    split_examples = stratified_split(examples)
    model, curve_rows = fit_boosted_trees(
        split_examples, params, alike=PLACE_POSITIONS, bins=bins
    )
    out.table("boosting_model", model.to_frame(out.spark).coalesce(1))
    curve = create_local_df(out.spark, curve_rows, LEARNING_CURVE)
    out.report("boosting_curve", curve)
    return model, curve


def _open_probability_store(out: Outputs, kind: str) -> ProbabilityStore:
    return ProbabilityStore(out.spark, out.path(f"{kind}_probabilities"))
