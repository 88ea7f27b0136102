"""Resumable enrichment of the movie catalogue.

Results and the progress checkpoint are published atomically, so an interruption never causes a
movie to be skipped or processed twice.
"""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelwright.functions.columns import literal
from reelwright.jobs.runs import recorded_run
from reelwright.operators import enrichment
from reelwright.operators.frames import union_tables
from reelwright.plans.inputs import InputTables
from reelwright.runtime.scratch import materialize
from reelwright.runtime.session import run_concurrently
from reelwright.sources.store import Store


def enrich_movies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    catalogue_dir: str | None = None,
    batches: int = 1,
) -> DataFrame:
    """Enrich all cleaned movies from scratch, save the results, failures and summary, and return the main columns.

    Movies are read from the loaded store at ``catalogue_dir`` if it is set, and from ``data_dir`` otherwise.
    """
    inputs = InputTables(spark, data_dir)
    store = Store(spark, output_dir)
    enrich(
        _load_clean_movies(inputs, catalogue_dir),
        inputs,
        store,
        resume=False,
        batches=batches,
    )
    return store.table("enriched_movies").select(
        *enrichment.SEARCH_COLUMNS, *enrichment.MAIN_FIELDS
    )


def enrich_resume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    catalogue_dir: str | None = None,
    batches: int = 1,
    ignore_progress: bool = False,
) -> DataFrame:
    """Enrich only the movies not yet checkpointed in ``output_dir``, and return their outcomes."""
    inputs = InputTables(spark, data_dir)
    store = Store(spark, output_dir)
    return enrich(
        _load_clean_movies(inputs, catalogue_dir),
        inputs,
        store,
        resume=not ignore_progress,
        batches=batches,
    )


def enrich(
    movies: DataFrame,
    inputs: InputTables,
    store: Store,
    resume: bool = True,
    batches: int = 1,
) -> DataFrame:
    """Enrich cleaned movies, checkpointing after each batch, and return the outcomes of this run.

    If no checkpoint exists, the run starts from scratch and overwrites any existing results.
    """
    with recorded_run(store, "enrichment"):
        is_resuming = resume and "enrich_progress" in store
        if is_resuming:
            movies = movies.join(
                store.table("enrich_progress"), "movie_id", "left_anti"
            )
        search_results = enrichment.attach_best_search_hit(
            movies, inputs.raw("search_hits")
        )
        batch_results = []
        for batch_index in range(batches):
            batch = search_results.filter(
                f"pmod(xxhash64(movie_id), {batches}) = {batch_index}"
            )
            # A pass over all movies needs nearly every document, and filtering by id would shuffle the raw payloads.
            meta_ids = (
                materialize(batch.select("meta_id").distinct())
                if is_resuming or batches > 1
                else None
            )
            documents = enrichment.get_latest_documents(
                inputs.raw("movie_details"), meta_ids
            )
            batch_results.append(
                materialize(enrichment.attach_documents(batch, documents))
            )
            _publish(
                store, batch_results[-1], keep_earlier=is_resuming or batch_index > 0
            )
    title = f"if(outcome = '{enrichment.ENRICHED}', meta_title, NULL)"
    return union_tables(batch_results).selectExpr(
        "movie_id", "outcome", "meta_id", f"{title} AS meta_title"
    )


def _load_clean_movies(inputs: InputTables, catalogue_dir: str | None) -> DataFrame:
    return (
        Store(inputs.spark, catalogue_dir).table("clean_movies")
        if catalogue_dir
        else inputs.movies
    )


def _publish(store: Store, attempts: DataFrame, keep_earlier: bool) -> None:
    now = literal(datetime.now(UTC))
    results = {
        "enriched_movies": enrichment.enriched_movies(attempts).selectExpr(
            "*", f"{now} AS enriched_at"
        ),
        "failed_movies": enrichment.failed_movies(enrichment.get_outcomes(attempts)),
        "enrich_progress": attempts.selectExpr("movie_id", f"{now} AS saved_at"),
    }
    with store.release() as release:
        write = release.append_rows if keep_earlier else release.write_table
        enriched, failed, _ = run_concurrently(
            store.spark, *(partial(write, *result) for result in results.items())
        )
        successes = enriched.selectExpr("*", f"'{enrichment.ENRICHED}' AS outcome")
        all_outcomes = union_tables([successes, failed.selectExpr("reason AS outcome")])
        release.write_table(
            "enrichment_summary", enrichment.summarize(all_outcomes), "json"
        )
