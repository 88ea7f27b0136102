import pytest

from reelwright.errors import MissingInputError
from reelwright.jobs.enrichment import enrich_movies, enrich_resume
from reelwright.jobs.feature_store import build_feature_store
from reelwright.operators import enrichment, partitioning
from reelwright.plans import catalogue
from reelwright.sources.store import Store
from reelwright.sources.tables import read_table
from tests.support import assert_same_rows, expected_result, rows_of


def test_interrupted_run_resumes_without_data_loss_or_duplicates(
    spark, odd_dir, tmp_path, monkeypatch
):
    # The second batch fails after its results are written, but before they are published.
    with monkeypatch.context() as patch, pytest.raises(IndexError):
        remaining_calls = [enrichment.summarize]
        patch.setattr(
            enrichment, "summarize", lambda attempts: remaining_calls.pop()(attempts)
        )
        enrich_resume(spark, odd_dir, tmp_path, batches=3)
    completed_ids = {
        movie
        for (movie,) in rows_of(
            Store(spark, tmp_path).table("enrich_progress"), "movie_id"
        )
    }
    outcomes = rows_of(expected_result("enrichment_outcomes", odd_dir))
    assert 0 < len(completed_ids) < len(outcomes)

    resumed_df = enrich_resume(spark, odd_dir, tmp_path)
    assert rows_of(resumed_df, "movie_id", "outcome") == [
        (row[0], row[2]) for row in outcomes if row[0] not in completed_ids
    ]
    assert enrich_resume(spark, odd_dir, tmp_path).count() == 0

    store = Store(spark, tmp_path)
    expected_movies = expected_result("enrich_movies", odd_dir)
    assert_same_rows(
        store.table("enriched_movies").select(*expected_movies.column_names),
        expected_movies,
    )
    assert_same_rows(
        catalogue.enrich_credits(spark, tmp_path),
        expected_result("enrich_credits", odd_dir),
    )
    assert rows_of(store.table("failed_movies")) == [
        row for row in outcomes if row[2] != "enriched"
    ]
    assert rows_of(store.table("enrich_progress"), "movie_id") == [
        row[:1] for row in outcomes
    ]
    assert_same_rows(
        store.table("enrichment_summary"),
        expected_result("enrichment_summary", odd_dir),
    )

    assert enrich_resume(spark, odd_dir, tmp_path, ignore_progress=True).count() == len(
        outcomes
    )
    assert Store(spark, tmp_path).table("enrich_progress").count() == len(outcomes)


def test_resume_without_saved_progress_reprocesses_all_movies(spark, odd_dir, tmp_path):
    outcomes = rows_of(catalogue.enrichment_outcomes(spark, odd_dir, tmp_path))
    enrich_resume(spark, odd_dir, tmp_path)
    store = Store(spark, tmp_path)
    assert rows_of(store.table("failed_movies")) == [
        row for row in outcomes if row[2] != "enriched"
    ]
    assert store.table("enrichment_summary").first().total_processed == len(outcomes)


def test_get_latest_documents_is_lazy_and_flattens_large_log_before_shuffle(
    spark, odd_dir, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(partitioning, "_SMALLEST_SPLIT_BYTES", 0)
    fetches_df, hits_df = (
        read_table(spark, odd_dir, name) for name in ("movie_details", "search_hits")
    )
    last_job_id = max(spark.sparkContext.statusTracker().getJobIdsForGroup())
    enrichment.get_latest_documents(
        fetches_df.join(hits_df.select("meta_id").distinct(), "meta_id")
    )
    plan = (
        enrichment.get_latest_documents(fetches_df)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert max(spark.sparkContext.statusTracker().getJobIdsForGroup()) == last_job_id
    assert plan.count("Exchange") == 1 and plan.index("Exchange") < plan.index(
        "payload"
    )


def test_enrich_movies_raises_when_clean_movies_is_missing(spark, odd_dir, tmp_path):
    with pytest.raises(MissingInputError, match="clean_movies"):
        enrich_movies(spark, odd_dir, catalogue_dir=str(tmp_path))
