"""Data-parallel training of models whose embedding tables grow with the data.

Examples are partitioned once into shards of bounded size and written to the shared directory. Each embedding row is
stored once: with its shard if no other shard references it, otherwise in an owner partition determined by its id.
In each epoch (pass), a shard reads only the shared rows it references, and one shuffle sends its updates to their
owners. If there are many shards and the rows can be memory-mapped, small task groups pre-aggregate their updates.
No table is ever broadcast or collected. Each epoch cleans up its shuffle files and replaces the previous checkpoint,
so disk usage does not grow with the number of epochs, and a lost executor recomputes at most one epoch.

All randomness is seeded by shard and epoch, and updates are summed in a fixed order: the same examples
produce the same model, regardless of row order or cluster size.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple, Self

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from reelwright.models import training_tasks as tasks
from reelwright.models.learner import Learner
from reelwright.operators.partitioning import group_round_robin
from reelwright.runtime.array_files import mounted_path, resolve_shared_dir
from reelwright.runtime.files import TemporaryFolder
from reelwright.runtime.scratch import materialize, temporary_folder
from reelwright.runtime.session import run_concurrently, freeing_shuffles

# Maximum number of training examples per task.
SHARD_EXAMPLES = 500_000
# Above this many senders, updates are tree-aggregated so that no task receives a hot row from all of them.
MAX_FAN_IN = 256
# Groups with more examples than this are salted across shards, in chunks of a quarter of this limit.
MAX_GROUP_EXAMPLES = 1_000
# Limit on the total examples across learners trained concurrently, since each has its own weights on disk.
MAX_EXAMPLES_AT_ONCE = 12_000_000

# Small inputs are still split across this many tasks, as long as each gets enough training examples.
_MIN_TASKS = 8
_MIN_SHARDS = 2
_MIN_EXAMPLES = 2_000
# A shard with fewer whole buckets than this is not a representative sample of the examples.
_MIN_BUCKETS = 500
# Grouping shards must leave at least this many task groups. They fix the summation order, so cluster size is ignored.
_MIN_TASK_GROUPS = 12
_MESSAGE_SCHEMA = from_arrow_schema(tasks.MESSAGE_SCHEMA).simpleString()
_NUMBER_SCHEMA = "number bigint"

Metrics = dict[str, float]
_TaskFn = Callable[..., Iterator[pa.RecordBatch]]


class EpochResult(NamedTuple):
    """Metrics for one epoch of training with early stopping, and whether its loss was the best so far."""

    measures: Metrics
    loss: float
    improved: bool


@dataclass(frozen=True)
class Weights:
    """A checkpoint of the learners' ``state`` after ``n_passes`` epochs, with its example and weight directories."""

    spark: SparkSession
    state: tasks.TrainingState
    examples: TemporaryFolder
    n_passes: int = 0
    folder: TemporaryFolder | None = None

    def trained(self, n_passes: int, holds_out: bool = True) -> Self:
        """Return the checkpoint after ``n_passes`` more epochs. If ``holds_out`` is false, also train on holdout data."""
        weights = self
        for _ in range(n_passes):
            previous = weights
            weights = weights.after_pass(holds_out)
            if previous is not self:
                previous.discard()
        return weights

    def after_pass(
        self, holds_out: bool = True, successors: Sequence[Learner] | None = None
    ) -> Self:
        """Run one epoch and return its checkpoint. Any ``successors`` replace the learners starting at its merge step."""
        folder = temporary_folder(self.spark, "weights")
        n_shards = self.state.n_shards
        weights_dir = resolve_shared_dir(self.spark, "weights", folder.path)
        state = replace(self.state, learners=successors or self.state.learners)
        if mounted_path(weights_dir):
            task_groups = self._crews()
            updates = self._per_task(
                task_groups,
                partial(tasks.run_crew, self.n_passes, holds_out, weights_dir),
                _MESSAGE_SCHEMA,
            )
            fan_in = len(task_groups) // len(state.learners)
        else:
            updates = self._per_shard(
                partial(tasks.run_pass, self.n_passes, holds_out, weights_dir),
                _MESSAGE_SCHEMA,
            )
            fan_in = n_shards
        if fan_in > MAX_FAN_IN:
            group_size = math.isqrt(n_shards)
            keyed_updates = updates.selectExpr(
                "*",
                f"task - task % {n_shards} % {group_size} + owner % {n_shards} % {group_size} AS seat",
            )
            updates = self._per_group(
                keyed_updates, "seat", tasks.pool_reports, _MESSAGE_SCHEMA
            )
        owners = _numbers(
            self._per_group(
                updates,
                "owner",
                partial(tasks.merge_reports, weights_dir, state),
                _NUMBER_SCHEMA,
            )
        )
        state = replace(state, weights=weights_dir, owners=owners)
        return replace(self, state=state, n_passes=self.n_passes + 1, folder=folder)

    def measures(self) -> dict[int, Metrics]:
        """Return metrics summed over all shards, keyed by learner index."""
        shard_totals = self._per_shard(
            tasks.measure_shard, "learner int, measure string, total double"
        )
        metrics = {}
        with freeing_shuffles(self.spark):
            for learner_index, name, total in (
                shard_totals.groupBy("learner", "measure").sum("total").collect()
            ):
                metrics.setdefault(learner_index, {})[name] = total
        return metrics

    def tables(self, **id_columns: str) -> list[DataFrame]:
        """Materialize the named embedding tables, each with its id column and a ``vector``. Assumes a single learner."""
        task_ids = sorted(self.state.owners.union(self.state.tasks))

        def export_table(name: str, id_column: str) -> DataFrame:
            embeddings = self._per_task(
                task_ids,
                partial(tasks.export_rows, name),
                "id bigint, vector array<float>",
            )
            return materialize(embeddings.withColumnRenamed("id", id_column))

        return run_concurrently(
            self.spark, *(partial(export_table, *entry) for entry in id_columns.items())
        )

    def finish(self, **id_columns: str) -> list[DataFrame]:
        """Export the ``tables`` and end training by deleting this checkpoint and the stored examples."""
        tables = self.tables(**id_columns)
        self.discard()
        self.examples.remove()
        return tables

    def discard(self) -> None:
        """Delete the weight files of a checkpoint that is no longer needed."""
        if self.folder:
            self.folder.remove()

    def _crews(self) -> list[list[int]]:
        """Assign each learner's tasks round-robin to groups of roughly equal size."""
        state = self.state
        shards = sorted(self.state.filled)
        task_groups = []
        for learner_index, learner in enumerate(state.learners):
            n_groups = min(
                len(shards),
                max(_MIN_TASK_GROUPS, math.ceil(len(shards) / learner.crew_shards)),
            )
            task_groups += [
                [
                    learner_index * state.n_shards + shard
                    for shard in shards[start::n_groups]
                ]
                for start in range(n_groups)
            ]
        return task_groups

    def _per_shard(self, work: _TaskFn, schema: str) -> DataFrame:
        """Run ``work`` on each shard with access to the shared rows.

        Files in remote storage cannot be memory-mapped, so in that case the rows are shuffled from their owners.
        """
        state = self.state
        if not state.weights or mounted_path(state.weights):
            return self._per_task(state.tasks, work, schema)
        requests = self._per_task(state.tasks, tasks.ask_for_rows, _MESSAGE_SCHEMA)
        responses = self._per_group(
            requests, "owner", partial(tasks.send_rows, state), _MESSAGE_SCHEMA
        )
        return self._per_group(
            responses,
            "task",
            lambda messages: pa.Table.from_batches(
                work(state, messages["task"][0].as_py(), messages)
            ),
            schema,
        )

    def _per_task(
        self, numbers: list[int] | list[list[int]], work: _TaskFn, schema: str
    ) -> DataFrame:
        state = self.state
        n_partitions = min(self._n_spark_tasks(), max(1, len(numbers)))

        def run_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for start in (
                start for batch in batches for start in batch["id"].to_pylist()
            ):
                for task in numbers[start::n_partitions]:
                    yield from work(state, task)

        return self.spark.range(n_partitions, numPartitions=n_partitions).mapInArrow(
            run_partition, schema
        )

    def _per_group(
        self,
        df: DataFrame,
        number: str,
        work: Callable[[pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        return group_round_robin(df, number, self._n_spark_tasks()).applyInArrow(
            lambda group: work(group), schema
        )

    def _n_spark_tasks(self) -> int:
        """Return the Spark task count: one per shard, running its learners sequentially, unless cores would be idle.

        Task startup costs as much as an epoch on a small shard, and a hyperparameter search trains dozens of learners.
        """
        n_shards = self.state.n_shards
        n_cores = self.spark.sparkContext.defaultParallelism
        return min(n_shards * len(self.state.learners), max(n_shards, n_cores))


class Trainer:
    """Trains one model per learner on the same materialized examples.

    Examples with the same ``group`` value are co-located in one shard, unless the group is too large. Without a
    group, every shard is a random sample. If ``bucket_column`` identifies small buckets of examples that reference
    the same few embedding rows, whole buckets are sampled instead, provided there are more than a few shards and
    each gets many buckets. Updates for those rows are then sent at most once per bucket rather than once per example.
    """

    def __init__(
        self,
        examples: DataFrame,
        learners: Sequence[Learner],
        group: str | None,
        shard_examples: int = SHARD_EXAMPLES,
        bucket_column: str | None = None,
    ):
        n_examples, keyed_examples = run_concurrently(
            examples.sparkSession,
            examples.count,
            partial(_with_shard_keys, examples, group),
        )
        n_parallel_shards = math.ceil(
            min(_MIN_TASKS, n_examples // _MIN_EXAMPLES) / len(learners)
        )
        n_shards = max(
            _MIN_SHARDS, n_parallel_shards, math.ceil(n_examples / shard_examples)
        )
        can_bucket = bucket_column and group is None and n_shards > _MIN_TASKS
        if (
            can_bucket
            and examples.select(bucket_column).distinct().count()
            >= _MIN_BUCKETS * n_shards
        ):
            keyed_examples = keyed_examples.selectExpr(
                "* EXCEPT (lot)", f"xxhash64({bucket_column}) AS lot"
            )

        self._n_at_once = max(1, MAX_EXAMPLES_AT_ONCE // max(1, n_examples))
        self.examples = keyed_examples.selectExpr(
            "* EXCEPT (lot)", f"int(pmod(lot, {n_shards})) AS shard"
        )
        spark = examples.sparkSession
        folder = temporary_folder(spark, "examples")
        examples_dir = resolve_shared_dir(spark, "examples", folder.path)
        write_shard = partial(tasks.store_shard, learners[0], group, examples_dir)
        shard_ids = group_round_robin(self.examples, "shard", n_shards).applyInArrow(
            lambda rows: write_shard(rows), _NUMBER_SCHEMA
        )
        self._untrained = Weights(
            spark,
            tasks.TrainingState(learners, n_shards, examples_dir, _numbers(shard_ids)),
            folder,
        )

    def fit(
        self, n_passes: int, successors: Sequence[Learner] | None = None
    ) -> Weights:
        """Train for ``n_passes`` epochs. Any ``successors`` replace the learners starting at the final merge step."""
        return _train_until(self._untrained, n_passes, successors)

    def learning_curves(
        self, eval_epochs: Sequence[int]
    ) -> dict[tuple[int, int], Metrics]:
        """Return every learner's metrics after each of ``eval_epochs``, keyed by (learner index, epoch)."""
        state, curves = self._untrained.state, {}
        for start in range(0, len(state.learners), self._n_at_once):
            batch_state = replace(
                state, learners=state.learners[start : start + self._n_at_once]
            )
            weights = replace(self._untrained, state=batch_state)
            for epoch in sorted(set(eval_epochs)):
                weights = _train_until(weights, epoch)
                curves |= {
                    (start + learner_index, epoch): metrics
                    for learner_index, metrics in weights.measures().items()
                }
            weights.discard()
        return curves

    def fit_until_stalled(
        self,
        loss: Callable[[Metrics], float],
        max_passes: int,
        patience: int,
        min_gain: float,
    ) -> tuple[Weights, list[EpochResult]]:
        """Train a single learner, stopping early once ``patience`` epochs in a row fail to lower the loss by ``min_gain``.

        Returns the weights of the last epoch that improved and the per-epoch history, which is empty if there
        are no examples. Only the best and the latest checkpoints are kept during training.
        """
        if max_passes < 1:
            return self._untrained, []
        best = latest = self.fit(1)
        history, best_loss = [], math.inf
        while metrics := latest.measures().get(0):
            epoch_loss = loss(metrics)
            history.append(
                EpochResult(metrics, epoch_loss, epoch_loss < best_loss - min_gain)
            )
            if history[-1].improved:
                if best is not latest:
                    best.discard()
                best, best_loss = latest, epoch_loss
            should_stop = latest.n_passes >= min(max_passes, best.n_passes + patience)
            previous = latest
            latest = None if should_stop else latest.trained(1)
            if previous is not best:
                previous.discard()
            if should_stop:
                break
        return best, history


def _with_shard_keys(examples: DataFrame, group: str | None) -> DataFrame:
    """Add a row hash (``turn``), a shard key (``lot``) and whether the group is split across shards (``is_split``)."""
    hashed = examples.selectExpr("*", "xxhash64(*) AS turn")
    if group is None:
        return hashed.selectExpr("*", "true AS is_split", "turn AS lot")
    skewed_groups = (
        examples.groupBy(group).count().where(f"count > {MAX_GROUP_EXAMPLES}")
    )
    n_salts = f"coalesce(ceil(4 * count / {MAX_GROUP_EXAMPLES}), 1)"
    return hashed.join(materialize(skewed_groups), group, "left").selectExpr(
        *hashed.columns,
        "count IS NOT NULL AS is_split",
        f"hash({group}) + pmod(turn, {n_salts}) AS lot",
    )


def _numbers(write_results: DataFrame) -> frozenset[int]:
    """Trigger the write tasks and collect the ids of the files they write."""
    with freeing_shuffles(write_results.sparkSession):
        return frozenset(
            file_id for (file_id,) in write_results.select("number").collect()
        )


def _train_until(
    weights: Weights, n_passes: int, successors: Sequence[Learner] | None = None
) -> Weights:
    if n_passes < 1:
        raise ValueError("training takes at least one pass")
    while weights.n_passes < n_passes:
        is_last = weights.n_passes + 1 == n_passes
        previous = weights
        weights = weights.after_pass(successors=successors if is_last else None)
        previous.discard()
    return weights
