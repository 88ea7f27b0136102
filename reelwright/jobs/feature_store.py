"""Build all movie features in one consistent release."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelwright.functions.columns import to_aliased_columns
from reelwright.jobs.runs import recorded_run
from reelwright.models import people
from reelwright.operators import features, tfidf
from reelwright.plans.features import FEATURE_INPUTS
from reelwright.plans.inputs import InputTables
from reelwright.runtime.session import run_concurrently
from reelwright.sources.store import Release, Store


def build_feature_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the text, embedding, genre and numeric features, with the fitted artifacts needed to reapply them.

    Returns the feature mapping, which records the features stored for each enriched movie.
    """
    inputs = InputTables(spark, data_dir)
    store = Store(spark, output_dir)
    with recorded_run(store, "feature_store"), store.release() as release:
        inputs.keep_enriched("meta_title", *FEATURE_INPUTS)
        writers = (
            _write_text_features,
            _write_embeddings,
            _write_genre_features,
            _write_numeric_features,
        )
        run_concurrently(spark, *(partial(write, release, inputs) for write in writers))
        mapping, _ = run_concurrently(
            spark,
            partial(_write_mapping, release, inputs),
            partial(_write_reports, release, inputs),
        )
    return mapping


def _write_text_features(release: Release, inputs: InputTables) -> None:
    weights = release.write_table(
        "tfidf_weights", tfidf.term_weights(inputs.text_vectors, inputs.vocabulary)
    )
    release.write_table(
        "tfidf_vocabulary", tfidf.rank_terms(inputs.vocabulary, weights)
    )


def _write_embeddings(release: Release, inputs: InputTables) -> None:
    vectors = release.write_table(
        "person_embeddings", people.person_embeddings(inputs.enriched)
    )
    release.write_table(
        "movie_embeddings", people.movie_embeddings(inputs.enriched, vectors)
    )


def _write_genre_features(release: Release, inputs: InputTables) -> None:
    genre_order = release.write_table(
        "genre_order", features.genre_order(inputs.enriched)
    )
    release.write_table(
        "genre_multi_hot", features.genre_flags(inputs.enriched, genre_order)
    )


def _write_numeric_features(release: Release, inputs: InputTables) -> None:
    scaler = release.write_table("numeric_scaler", features.fit_scaler(inputs.enriched))
    release.write_table(
        "numeric_features", features.standardize(inputs.enriched, scaler)
    )


def _write_mapping(release: Release, inputs: InputTables) -> DataFrame:
    feature_tables = [
        release.table("movie_embeddings").selectExpr(
            "movie_id", "true AS has_embeddings"
        ),
        release.table("numeric_features").selectExpr(
            "movie_id", "true AS has_metadata"
        ),
        release.table("tfidf_weights")
        .groupBy("movie_id")
        .agg(*to_aliased_columns(n_terms="int(count(*))")),
        release.table("genre_multi_hot").select("movie_id", "n_genres"),
    ]
    mapping = inputs.enriched.selectExpr(
        "movie_id", "meta_title", "release_year", "overview != '' AS has_tfidf"
    )
    for feature_table in feature_tables:
        mapping = mapping.join(feature_table, "movie_id", "left")
    defaults = {
        "has_embeddings": False,
        "has_metadata": False,
        "n_terms": 0,
        "n_genres": 0,
    }
    return release.write_table("feature_mapping", mapping.fillna(defaults))


def _write_reports(release: Release, inputs: InputTables) -> None:
    feature_tables = map(
        release.table,
        ("tfidf_vocabulary", "movie_embeddings", "genre_multi_hot", "numeric_features"),
    )
    report = features.validation_report(inputs.text_vectors, *feature_tables)
    counts = release.write_table("feature_validation", report, "json").first()
    shapes = {
        "tfidf_weights": [counts.n_docs, counts.n_terms],
        "movie_embeddings": [counts.n_movies, people.VECTOR_SIZE * len(people.ROLES)],
        "genre_multi_hot": [counts.n_movies, release.table("genre_order").count()],
        "numeric_features": [counts.n_movies, len(features.NUMERIC_FEATURES)],
    }
    release.write_document(
        "feature_summary", {"n_movies": counts.n_movies, "shapes": shapes}
    )
