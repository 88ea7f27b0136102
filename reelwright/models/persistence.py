"""Save recommenders as immutable numbered versions and track which one is published.

A version consists of JSON metadata and Parquet tables, so loading one executes no stored code. Every save creates new
versions, and a name resolves to its latest version. Hybrids and publications pin versions by number, so retraining
cannot change a saved model or the model served by default.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame

from reelwright.errors import MissingInputError
from reelwright.models.base import Recommender
from reelwright.models.baselines import PopularityBaseline, RandomBaseline
from reelwright.models.content import NeighbourRecommender
from reelwright.models.factors import FactorModel
from reelwright.models.hybrids import (
    ItemSwitchingHybrid,
    NormalizedHybrid,
    SwitchingHybrid,
    WeightedHybrid,
)
from reelwright.models.neural import NeuralModel
from reelwright.models.recurrent import RecurrentModel
from reelwright.models.svdpp import SvdppModel
from reelwright.sources.store import Release, Store

_MODEL_CLASSES = {
    "popularity": PopularityBaseline,
    "random": RandomBaseline,
    "neighbours": NeighbourRecommender,
    "factors": FactorModel,
    "svdpp": SvdppModel,
    "neural": NeuralModel,
    "recurrent": RecurrentModel,
    "weighted": WeightedHybrid,
    "normalized": NormalizedHybrid,
    "switching": SwitchingHybrid,
    "item_switching": ItemSwitchingHybrid,
}
_MODEL_PATH_PATTERN = re.compile(r"models/([^/]+)/([0-9]+)")
_PUBLISHED_OUTPUT = "published_model"


@dataclass(frozen=True)
class ModelVersion:
    """A loaded model version and the ratings it was trained on."""

    number: int
    name: str
    model: Recommender
    history: DataFrame


def save_models(
    release: Release, history: DataFrame, **models: Recommender
) -> dict[str, int]:
    """Write a new version of each model and one shared copy of the training ratings. Return version numbers by name.

    Each member of a hybrid is also saved once, as a version under its own name.
    """
    models, first_version = (
        _include_hybrid_members(models),
        max(get_version_names(release.outputs), default=0) + 1,
    )
    versions = {name: version for version, name in enumerate(models, first_version)}
    tables = {f"training_ratings/{first_version}": history}
    for name, model in models.items():
        if not _MODEL_PATH_PATTERN.fullmatch(
            model_path := f"models/{name}/{versions[name]}"
        ):
            raise ValueError(f"'{name}' cannot name a model")
        field_values = {
            field.name: getattr(model, field.name) for field in fields(model)
        }
        member_versions = {
            member: versions[member] for member in field_values.pop("models", ())
        }
        dataframes = {
            field: value
            for field, value in field_values.items()
            if isinstance(value, DataFrame)
        }
        tables |= {f"{model_path}/{field}": df for field, df in dataframes.items()}
        metadata = {
            "kind": next(
                kind
                for kind, model_type in _MODEL_CLASSES.items()
                if isinstance(model, model_type)
            ),
            "members": member_versions,
            "tables": list(dataframes),
            "history": f"training_ratings/{first_version}",
            "values": {
                field: value
                for field, value in field_values.items()
                if field not in dataframes
            },
        }
        release.write_document(model_path, metadata)
    release.write_tables(**tables)
    return versions


def get_version_names(outputs: Iterable[str]) -> dict[int, str]:
    """Map each version number in a store's outputs to its model name."""
    return dict(
        sorted(
            (int(match[2]), match[1])
            for match in map(_MODEL_PATH_PATTERN.fullmatch, list(outputs))
            if match
        )
    )


def load_version(store: Store, model_ref: int | str | None = None) -> ModelVersion:
    """Load a version by number, or the latest version of a named model. Defaults to the published version."""
    version = _resolve_version_number(store, model_ref)
    name = get_version_names(store)[version]
    model_path = f"models/{name}/{version}"
    metadata = store.document(model_path)
    field_values = metadata["values"] | {
        field: store.table(f"{model_path}/{field}") for field in metadata["tables"]
    }
    if metadata["members"]:
        field_values["models"] = {
            member: load_model(store, member_version)
            for member, member_version in metadata["members"].items()
        }
    return ModelVersion(
        version,
        name,
        _MODEL_CLASSES[metadata["kind"]](**field_values),
        store.table(metadata["history"]),
    )


def load_model(store: Store, model_ref: int | str | None = None) -> Recommender:
    """Load a version with ``load_version`` and return only its model."""
    return load_version(store, model_ref).model


def read_publications(store: Store) -> list[dict]:
    """Return the ``model_name``, ``version`` and metrics of each publication not rolled back. The last is current."""
    if _PUBLISHED_OUTPUT not in store:
        return []
    current = store.document(_PUBLISHED_OUTPUT)
    return [*current.pop("earlier"), current]


def record_publication(
    release: Release, name: str, version: int | None, **metrics: float
) -> None:
    """Publish a version as the default for serving. ``version`` is None for an externally deployed model."""
    publications = read_publications(release.store)
    # Republishing the current model replaces its record, so it does not add a rollback step.
    if publications and (
        publications[-1]["model_name"],
        publications[-1]["version"],
    ) == (name, version):
        publications.pop()
    write_publications(
        release, [*publications, {"model_name": name, "version": version, **metrics}]
    )


def write_publications(release: Release, records: list[dict]) -> None:
    """Overwrite the history returned by ``read_publications``. ``records`` must not be empty."""
    release.write_document(_PUBLISHED_OUTPUT, {**records[-1], "earlier": records[:-1]})


def _resolve_version_number(store: Store, model_ref: int | str | None) -> int:
    if model_ref is None:
        if not (records := read_publications(store)):
            raise MissingInputError(
                f"{store.root} has no published model; publish one, or name a saved one"
            )
        model_ref, version = records[-1]["model_name"], records[-1]["version"]
    else:
        version = max(
            (
                entry[0]
                for entry in get_version_names(store).items()
                if model_ref in entry
            ),
            default=None,
        )
    if version is None:
        raise MissingInputError(f"the model {model_ref!r} is not saved in {store.root}")
    return version


def _include_hybrid_members(models: dict[str, Recommender]) -> dict[str, Recommender]:
    all_models = dict(models)
    for model in models.values():
        for name, member in _include_hybrid_members(
            getattr(model, "models", {})
        ).items():
            if all_models.setdefault(name, member) is not member:
                raise ValueError(f"two different models are named '{name}'")
    return all_models
