"""Model promotion and rollback. A challenger must beat the incumbent by a margin to be served.

Both versions are reloaded and evaluated per user on the same test ratings, without retraining. The decision and
any resulting publication are committed in one release, so a failed run leaves the served model unchanged.
"""

from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession

from reelwright.errors import MissingInputError
from reelwright.functions.columns import literal
from reelwright.functions.numbers import COMPARISON_DECIMALS
from reelwright.jobs.runs import recorded_run
from reelwright.models.base import lists_of, get_distinct_users
from reelwright.models.persistence import (
    load_version,
    read_publications,
    record_publication,
    get_version_names,
    write_publications,
)
from reelwright.operators.evaluation import paired_comparison
from reelwright.operators.frames import constant_rows, union_tables
from reelwright.runtime.scratch import scratch_scope
from reelwright.runtime.session import run_concurrently, freeing_shuffles
from reelwright.settings import LIST_LENGTH
from reelwright.sources.store import Release, Store
from reelwright.sources.tables import read_requests

# The relative margin by which a challenger's F1 must exceed the incumbent's.
PROMOTION_MARGIN = 0.02
# Audit table that records every promotion and rollback decision.
DECISIONS_TABLE = "model_decisions"

_DECISION_SCHEMA = {
    "step": "int",
    "version": "int",
    "model_name": "string",
    "f1": "double",
    "incumbent": "int",
    "gain": "double",
    "wins": "bigint",
    "losses": "bigint",
    "action": "string",
    "incumbent_f1": "double",
    "t_statistic": "double",
    "margin": "double",
}


def promote_model(
    spark: SparkSession,
    store_dir: str,
    version: int,
    test_file: str,
    margin: float = PROMOTION_MARGIN,
) -> DataFrame:
    """Publish a saved version if it beats the published one by the margin on a file of cleaned test ratings."""
    return evaluate_and_promote(
        Store(spark, store_dir), version, _read_ratings(spark, test_file), margin
    )


def roll_back_model(
    spark: SparkSession, store_dir: str, test_file: str | None = None
) -> DataFrame:
    """Roll back the latest publication. If a file of cleaned test ratings is given, also evaluate the impact."""
    return roll_back(
        Store(spark, store_dir), _read_ratings(spark, test_file) if test_file else None
    )


def model_versions(spark: SparkSession, store_dir: str) -> DataFrame:
    """List the model versions saved in a store and flag the published one."""
    store = Store(spark, store_dir)
    published = [record["version"] for record in read_publications(store)[-1:]]
    rows = [
        (version, name, version in published)
        for version, name in get_version_names(store).items()
    ]
    return constant_rows(
        spark, rows, {"version": "int", "model_name": "string", "published": "boolean"}
    )


def evaluate_and_promote(
    store: Store, version: int, test: DataFrame, margin: float = PROMOTION_MARGIN
) -> DataFrame:
    """Evaluate a version against the incumbent on stored test ratings, then record and return the decision.

    The action is 'promoted' if there is no incumbent or the version's F1 exceeds the incumbent's by more than the
    relative ``margin``, and 'refused' otherwise. An externally deployed model cannot be evaluated, so the last
    version published before it is used as the incumbent.
    """
    with recorded_run(store, "promote_model"), store.release() as release:
        incumbent = next(
            (
                record["version"]
                for record in reversed(read_publications(store))
                if record["version"]
            ),
            None,
        )
        metrics = _evaluate_versions(store, version, incumbent, test)
        name = get_version_names(store)[version]
        is_better = incumbent is None or _exceeds(
            metrics.f1, (1 + margin) * metrics.incumbent_f1
        )
        if is_better:
            record_publication(release, name, version, f1=metrics.f1)
        metadata = {
            "version": version,
            "model_name": name,
            "incumbent": incumbent,
            "margin": margin,
        }
        return _record_decision(
            release,
            action="promoted" if is_better else "refused",
            **metadata,
            **metrics.asDict(),
        )


def roll_back(store: Store, test: DataFrame | None = None) -> DataFrame:
    """Restore the previously published model, then record and return a 'rolled_back' decision.

    The first publication has no predecessor, so it stays in place. If ``test`` ratings are given, the restored
    version is evaluated against the one it replaces, as in ``evaluate_and_promote``.
    """
    with recorded_run(store, "roll_back_model"), store.release() as release:
        if not (records := read_publications(store)):
            raise MissingInputError(f"{store.root} has no published model to roll back")
        remaining = records[:-1] or records
        incumbent = records[-1]["version"]
        restored = {field: remaining[-1][field] for field in ("version", "model_name")}
        if test is not None and restored["version"]:
            restored |= _evaluate_versions(
                store, restored["version"], incumbent, test
            ).asDict()
        write_publications(release, remaining)
        return _record_decision(
            release, action="rolled_back", incumbent=incumbent, **restored
        )


def _evaluate_versions(
    store: Store, challenger: int, incumbent: int | None, test: DataFrame
) -> Row:
    """Compare the versions on ``test``. Each generates recommendations from its own training ratings."""
    versions = {"challenger": load_version(store, challenger)}
    if incumbent is not None:
        versions["incumbent"] = load_version(store, incumbent)
    with scratch_scope(store.spark), freeing_shuffles(store.spark):
        recommend = partial(lists_of, users=get_distinct_users(test), n=LIST_LENGTH)
        tasks = [
            partial(recommend, {role: saved.model}, history=saved.history)
            for role, saved in versions.items()
        ]
        return paired_comparison(
            union_tables(run_concurrently(store.spark, *tasks)), test, *versions
        ).first()


def _exceeds(value: float, threshold: float) -> bool:
    return round(value, COMPARISON_DECIMALS) > round(threshold, COMPARISON_DECIMALS)


def _record_decision(release: Release, **decision: object) -> DataFrame:
    store = release.store
    decision["step"] = 1 + (
        len(store.paths(DECISIONS_TABLE)) if DECISIONS_TABLE in store else 0
    )
    row = constant_rows(
        store.spark, [list(map(decision.get, _DECISION_SCHEMA))], _DECISION_SCHEMA
    )
    return release.append_rows(DECISIONS_TABLE, row).filter(
        f"step = {literal(decision['step'])}"
    )


def _read_ratings(spark: SparkSession, path: str) -> DataFrame:
    return read_requests(spark, path, ["user_id", "movie_id", "rating"]).dropna()
