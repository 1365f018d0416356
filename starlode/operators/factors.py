"""Matrix factorisation by alternating least squares (Zhou et al., AAIM 2008).

Every user and business gets a short vector of latent factors, and a rating is predicted as their
dot product. Each vector's L2 penalty is weighted by its number of ratings.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlode.functions import blocks, kernels
from starlode.functions.stars import MAX_STARS, MIN_STARS, clamp
from starlode.functions.vectors import dot, l2_normalize
from starlode.operators.baskets import ID_KINDS, PAIR_KEY, stack_orientations
from starlode.operators.communities import detect_communities
from starlode.operators.ratings import MODEL_DEFAULT_STARS
from starlode.operators.vector_search import top_dot_products
from starlode.plans.branches import run_concurrently, union_all
from starlode.plans.lineage import (
    IterationCheckpointer,
    materialize,
    measure,
    save_table,
)
from starlode.plans.skew import skew_join

FACTOR_SCHEMA = "kind string, id string, n_ratings bigint, factors array<double>"
FIT_SCHEMA = "n_ratings bigint, rmse double, clamped_rmse double, loss double"
NEW_USER = "new_user"

_SCALE = (MIN_STARS, MAX_STARS)

# Blocks are sized within these bounds based on the core count. A skewed id is split once it would
# exceed the given fraction of a block. These settings do not affect the trained model.
MIN_PAIRS_PER_BLOCK = 20_000
MAX_PAIRS_PER_BLOCK = 1_000_000
SPLIT_ABOVE_SHARE = 0.1

# Minimum block count at which co-locating communities outweighs the cost of detecting them.
COMMUNITIES_FROM = 5

# Maximum number of iterations before the factors are checkpointed to truncate their lineage.
ITERATIONS_PER_PASS = 5


@dataclass(frozen=True)
class FactorSettings:
    """ALS hyperparameters. The same seed and data produce the same model on any cluster.

    Factors are initialised to positive values. With mixed signs, loosely connected communities
    could converge to opposite signs, which would ruin predictions between them.
    """

    rank: int = 4
    iterations: int = 20
    regularisation: float = 0.01
    seed: int = 42

    def __post_init__(self) -> None:
        if self.rank < 1 or self.iterations < 1 or self.regularisation <= 0:
            raise ValueError(
                f"rank, iterations and regularisation must be positive: {self}"
            )


STANDARD = FactorSettings()

# The standard settings overfit at around ten ratings per user. These generalise to unseen ratings.
TUNED = FactorSettings(iterations=10, regularisation=0.1)


@dataclass(frozen=True)
class FactorModel:
    """A trained model, stored as one ``FACTOR_SCHEMA`` DataFrame keyed by the original ids."""

    factors: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FactorModel:
        """Read a saved model."""
        return cls(spark.read.schema(FACTOR_SCHEMA).parquet(path))

    def save(self, path: str) -> FactorModel:
        """Write the model to a new directory and return the saved copy."""
        return FactorModel(save_table(self.factors, path))

    def vectors(self, kind: str) -> DataFrame:
        """Return ``<kind>_id`` and ``<kind>_factors`` for one kind, including folded-in users."""
        kind_factors = self.factors.filter(F.col("kind").isin(kind, f"new_{kind}"))
        return kind_factors.select("id", "factors").toDF(
            f"{kind}_id", f"{kind}_factors"
        )

    def score(self, pairs: DataFrame) -> DataFrame:
        """Add both sides' factors and their dot product, ``score``, null if either is unknown."""
        for kind in ID_KINDS:
            pairs = skew_join(pairs, self.vectors(kind), f"{kind}_id", "left")
        return pairs.withColumn("score", dot("user_factors", "business_factors"))

    def predict(
        self, requests: DataFrame, default: float = MODEL_DEFAULT_STARS
    ) -> DataFrame:
        """Add ``is_cold`` and ``stars``: the clamped score, or ``default`` for a cold start."""
        return self.explain(requests, default).drop("user_factors", "business_factors")

    def explain(
        self, requests: DataFrame, default: float = MODEL_DEFAULT_STARS
    ) -> DataFrame:
        """Return the output of ``predict`` along with the user and business factors."""
        return self.score(requests).select(
            *requests.columns,
            F.col("score").isNull().alias("is_cold"),
            F.coalesce(clamp("score"), F.lit(default)).alias("stars"),
            "user_factors",
            "business_factors",
        )

    def recommend(self, ratings: DataFrame, k: int = 10) -> DataFrame:
        """Return the ``k`` highest-scoring businesses that each user has not rated."""
        top_k = top_dot_products(
            self.vectors("user").toDF("query_id", "vector"),
            self.vectors("business").toDF("item_id", "vector"),
            ratings.select(*PAIR_KEY).toDF("query_id", "item_id"),
            k,
        )
        return top_k.selectExpr(
            "query_id AS user_id", "place", "item_id AS business_id", "score"
        )

    def nearest_businesses(self, k: int = 5) -> DataFrame:
        """Return each business's ``k`` nearest neighbours by ``cosine`` similarity of factors."""
        unit_vectors = self.vectors("business").select(
            "business_id", l2_normalize("business_factors")
        )
        top_k = top_dot_products(
            unit_vectors.toDF("query_id", "vector"),
            unit_vectors.toDF("item_id", "vector"),
            unit_vectors.selectExpr(
                "business_id AS query_id", "business_id AS item_id"
            ),
            k,
        )
        return top_k.selectExpr(
            "query_id AS business_id",
            "place",
            "item_id AS neighbour_id",
            "score AS cosine",
        )

    def fold_in(
        self, ratings: DataFrame, settings: FactorSettings = STANDARD
    ) -> DataFrame:
        """Compute factor rows for new users in ``ratings``, keeping the business factors fixed."""
        new_user_ratings = skew_join(ratings, self.vectors("user"), "user_id", "anti")
        business_factors = [F.col("business_factors")[i] for i in range(settings.rank)]
        gram = [
            x * y + (settings.regularisation if x is y else 0)
            for x in business_factors
            for y in business_factors
        ]
        partial_equations = skew_join(
            new_user_ratings, self.vectors("business"), "business_id"
        ).select(
            F.lit(NEW_USER).alias("kind"),
            F.col("user_id").alias("id"),
            F.lit(1).alias("n_ratings"),
            F.array(*gram, *[x * F.col("stars") for x in business_factors]).alias(
                "equations"
            ),
        )
        return _solve_factors(partial_equations, settings.rank)


class FactorTrainer:
    """Context manager that partitions ratings into blocks once per kind to fit several models.

    Ids are hash-partitioned into blocks, and a skewed id's ratings are split across several. The
    blocks stay cached, so an iteration shuffles only factors (see ``starlode.functions.blocks``).
    Each community is co-located, so most factors go to a single block regardless of the block
    count. MLlib's ALS is not used because it keeps all ratings of an id in one block and seeds its
    initial factors per block.
    """

    def __init__(self, ratings: DataFrame) -> None:
        self._spark = ratings.sparkSession
        self._tables = IterationCheckpointer(self._spark)
        with self._tables.next_pass():
            totals = [F.count("*").alias("n"), F.sum("stars").alias("star_sum")]
            # Repeated ratings' squared deviations from their pair mean add to every model's error.
            squared_deviations = (F.var_pop("stars") * F.count("*")).alias("scatter")
            grouped = ratings.groupBy(*PAIR_KEY).agg(*totals, squared_deviations)
            pairs, stats = measure(
                grouped, n_ratings=F.sum("n"), scatter=F.sum("scatter")
            )
            self._n_ratings = stats["n_ratings"]
            self._scatter = stats["scatter"]
            cores = self._spark.sparkContext.defaultParallelism
            self._n_blocks = max(
                min(cores, stats["rows"] // MIN_PAIRS_PER_BLOCK),
                math.ceil(stats["rows"] / MAX_PAIRS_PER_BLOCK),
            )
            self._blocks = self._lay_out(pairs, stats["rows"]) if stats["rows"] else {}

    def __enter__(self) -> FactorTrainer:
        return self

    def __exit__(self, *_: object) -> None:
        for block_df in self._blocks.values():
            block_df.unpersist()
        self._tables.clear()

    def fit(self, settings: FactorSettings = STANDARD) -> FactorModel:
        """Train one model."""
        return self.snapshots(settings, [settings.iterations])[settings.iterations]

    def snapshots(
        self, settings: FactorSettings, iterations: Collection[int]
    ) -> dict[int, FactorModel]:
        """Train once and return a model snapshot after each of the given ``iterations``."""
        if not self._blocks:
            return dict.fromkeys(
                iterations, FactorModel(self._spark.createDataFrame([], FACTOR_SCHEMA))
            )
        return {
            iteration: self._model(settings, messages)
            for iteration, messages in self._train(settings, iterations)
        }

    def fit_and_measure(
        self, settings: FactorSettings
    ) -> tuple[FactorModel, DataFrame]:
        """Train one model and return it with its training metrics (see ``progress``)."""
        if not self._blocks:
            return self.fit(settings), self._spark.createDataFrame([], FIT_SCHEMA)
        for _, messages in self._train(settings, [settings.iterations]):
            reports = self._deliver(messages["user"], "user", self._report(settings))
            result = self._model(settings, messages), self._add_up(settings, reports)
        return result

    def progress(
        self, settings: FactorSettings, iterations: Collection[int]
    ) -> dict[int, DataFrame]:
        """Train once and return the training metrics after each of the given ``iterations``.

        Each result has one ``FIT_SCHEMA`` row, or is empty if there are no ratings. ``loss`` is the
        mean squared error plus the regularisation penalty. Metrics are computed inside the blocks,
        which already hold both sides' factors, so no ratings are shuffled.
        """
        if not self._blocks:
            return dict.fromkeys(
                iterations, self._spark.createDataFrame([], FIT_SCHEMA)
            )
        step = self._step(settings)
        from_users = self._start(settings)
        metrics = {}
        checkpointer = IterationCheckpointer(self._spark)
        for iteration in range(1, max(iterations) + 1):
            handlers = [step] if iteration < max(iterations) else []
            handlers += [self._report(settings)] if iteration in iterations else []
            messages = self._deliver(
                self._deliver(from_users, "business", step), "user", *handlers
            )
            if iteration in iterations or iteration % ITERATIONS_PER_PASS == 0:
                with checkpointer.next_pass():
                    messages = materialize(messages)
            if iteration in iterations:
                metrics[iteration] = self._add_up(
                    settings, messages.filter("receiver < 0")
                )
            from_users = messages.filter("receiver >= 0")
        checkpointer.clear()
        return metrics

    def _train(
        self, settings: FactorSettings, iterations: Collection[int]
    ) -> Iterator[tuple[int, dict[str, DataFrame]]]:
        """Yield each requested iteration with the incoming messages for each kind.

        The messages are only valid until the generator advances.
        """
        step = self._step(settings)
        from_users = self._start(settings)
        checkpointer = IterationCheckpointer(self._spark)
        for iteration in range(1, max(iterations) + 1):
            if iteration in iterations or iteration % ITERATIONS_PER_PASS == 0:
                with checkpointer.next_pass():
                    from_users = materialize(from_users)
            from_businesses = self._deliver(from_users, "business", step)
            if iteration in iterations:
                yield iteration, {"user": from_businesses, "business": from_users}
            from_users = self._deliver(from_businesses, "user", step)
        checkpointer.clear()

    def _start(self, settings: FactorSettings) -> DataFrame:
        init_args = settings.rank, settings.seed, self._n_blocks
        user_blocks = self._blocks["user"].groupBy("block")
        return user_blocks.applyInArrow(
            lambda block: blocks.start(block, *init_args), blocks.MESSAGE_SCHEMA
        )

    def _step(self, settings: FactorSettings) -> Callable:
        return partial(
            blocks.step, regularisation=settings.regularisation, n_blocks=self._n_blocks
        )

    def _report(self, settings: FactorSettings) -> Callable:
        penalty = settings.regularisation
        return partial(
            blocks.report, regularisation=penalty, n_blocks=self._n_blocks, scale=_SCALE
        )

    def _deliver(
        self,
        messages: DataFrame,
        kind: str,
        *handlers: Callable,
        schema: str = blocks.MESSAGE_SCHEMA,
    ) -> DataFrame:
        """Cogroup each block of ``kind`` with its incoming messages and apply the handlers."""

        # Partial equations of split ids are sent to every block number, including empty blocks.
        def process_block(block, incoming):
            if not block:
                return pa.table({})
            return pa.concat_tables(handler(block, incoming) for handler in handlers)

        cogrouped = (
            self._blocks[kind].groupBy("block").cogroup(messages.groupBy("receiver"))
        )
        return cogrouped.applyInArrow(process_block, schema)

    def _model(
        self, settings: FactorSettings, messages: dict[str, DataFrame]
    ) -> FactorModel:
        finish = partial(blocks.finish, regularisation=settings.regularisation)

        def compute_factor_rows(kind: str) -> DataFrame:
            factor_rows = self._deliver(
                messages[kind], kind, finish, schema=blocks.RESULT_SCHEMA
            )
            return factor_rows.select(F.lit(kind).alias("kind"), "*")

        factor_rows, stats = measure(
            union_all(map(compute_factor_rows, ID_KINDS)), n_shares=F.count("equations")
        )
        unsplit_factors = factor_rows.filter("equations IS NULL").drop("equations")
        if not stats["n_shares"]:
            return FactorModel(unsplit_factors)
        split_factors = _solve_factors(
            factor_rows.filter("equations IS NOT NULL"), settings.rank
        )
        return FactorModel(unsplit_factors.unionByName(materialize(split_factors)))

    def _add_up(self, settings: FactorSettings, reports: DataFrame) -> DataFrame:
        def mean_error(column: str) -> Column:
            return (F.sum(column) + self._scatter) / self._n_ratings

        penalty = settings.regularisation * F.sum("squared_size") / self._n_ratings
        return materialize(
            reports.groupBy("receiver")
            .applyInArrow(
                lambda group: blocks.aggregate_block_errors(group, _SCALE),
                blocks.ERROR_SCHEMA,
            )
            .agg(
                F.lit(self._n_ratings).cast("long").alias("n_ratings"),
                F.sqrt(mean_error("squared_error")).alias("rmse"),
                F.sqrt(mean_error("clamped_error")).alias("clamped_rmse"),
                (mean_error("squared_error") + penalty).alias("loss"),
            )
        )

    def _lay_out(self, pairs: DataFrame, n_pairs: int) -> dict[str, DataFrame]:
        max_slice_size = max(1, int(SPLIT_ABOVE_SHARE * n_pairs / self._n_blocks))
        skewed_ids = materialize(
            stack_orientations(pairs)
            .groupBy("kind", "id")
            .agg(F.ceil(F.count("*") / max_slice_size).alias("n_slices"))
            .filter("n_slices > 1")
        )
        labels = (
            detect_communities(pairs, max_slice_size)
            if self._n_blocks >= COMMUNITIES_FROM
            else {}
        )
        pairs = pairs.drop("scatter")
        for kind, other_kind in (ID_KINDS, ID_KINDS[::-1]):
            slice_counts = skewed_ids.filter(F.col("kind") == kind).selectExpr(
                f"id AS {kind}_id", "n_slices"
            )
            salt = F.zeroifnull(
                F.pmod(F.xxhash64(f"{other_kind}_id", F.lit(kind)), "n_slices")
            )
            labelled = pairs
            partition_hash = F.xxhash64(f"{kind}_id", F.lit(kind))
            if labels:
                keyed = pairs.withColumn("key", F.hash(f"{kind}_id"))
                labelled = skew_join(keyed, labels[kind], "key", "left")
                partition_hash = F.when(
                    F.isnotnull("label"), F.xxhash64("label")
                ).otherwise(partition_hash)
            first_block = F.pmod(partition_hash, F.lit(self._n_blocks))
            pairs = skew_join(labelled, slice_counts, f"{kind}_id", "left").select(
                *pairs.columns,
                ((first_block + salt) % self._n_blocks).alias(f"{kind}_block"),
                F.isnotnull("n_slices").alias(f"{kind}_is_split"),
            )
        if labels:
            pairs = materialize(pairs)

        def build_blocks(kind: str, other_kind: str) -> DataFrame:
            side_columns = [
                F.col(f"{side}_{name}").alias(prefix + name)
                for side, prefix in ((kind, ""), (other_kind, "other_"))
                for name in ("id", "block", "is_split")
            ]
            # Incoming factors are ordered with split ids first, then by sender block.
            sender = F.when(F.col("other_is_split"), -1).otherwise(F.col("other_block"))
            arrival_window = Window.partitionBy("block").orderBy(sender, "other_id")
            block_df = (
                pairs.select(*side_columns, "n", "star_sum")
                .repartition(self._n_blocks, "block")
                .withColumn("column", F.dense_rank().over(arrival_window) - 1)
                .sortWithinPartitions("block", "id", "other_id")
                .withColumn("hash", F.xxhash64("id"))
                .withColumn(
                    "split_other", F.when(F.col("other_is_split"), F.col("other_id"))
                )
                .drop("other_id", "other_is_split")
                .mapInArrow(blocks.lay_out, blocks.BLOCK_SCHEMA)
                .repartition(self._n_blocks, "block")
                .persist()
            )
            # Populate the cache so Spark knows its partitioning and avoids reshuffling the blocks.
            block_df.count()
            return block_df

        build_user_blocks, build_business_blocks = (
            partial(build_blocks, *kinds) for kinds in (ID_KINDS, ID_KINDS[::-1])
        )
        return dict(
            zip(
                ID_KINDS,
                run_concurrently(self._spark, build_user_blocks, build_business_blocks),
            )
        )


def fit_als(ratings: DataFrame, settings: FactorSettings = STANDARD) -> FactorModel:
    """Train one model on all ratings, including repeated ratings of the same pair."""
    with FactorTrainer(ratings) as trainer:
        return trainer.fit(settings)


def _solve_factors(partial_equations: DataFrame, rank: int) -> DataFrame:
    """Sum partial normal ``equations`` with map-side aggregation and solve for the factors."""
    sums = [f"sum(equations[{position}])" for position in range(rank * (rank + 1))]
    gram, target = (
        F.expr(f"array({', '.join(part)})") for part in (sums[:-rank], sums[-rank:])
    )
    solution = F.arrow_udf(kernels.solve, "array<double>")("gram", "target")
    return (
        partial_equations.groupBy("kind", "id")
        .agg(
            F.sum("n_ratings").alias("n_ratings"),
            gram.alias("gram"),
            target.alias("target"),
        )
        .select("kind", "id", "n_ratings", solution.alias("factors"))
    )
