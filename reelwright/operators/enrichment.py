"""Enrich the movie catalogue with stored search results and detail documents from a metadata service."""

from pyspark.sql import DataFrame

from reelwright.functions.columns import literal
from reelwright.functions.documents import extract_field, parse_json_object
from reelwright.functions.numbers import percent
from reelwright.operators.partitioning import (
    reshuffle_for_skew_join,
    repartition_small_scan,
)
from reelwright.operators.ranking import first_per_group

ENRICHED = "enriched"
FAILURE_OUTCOMES = ("no_search_results", "details_fetch_failed", "exception")

# Number of top-billed actors to keep.
TOP_CAST = 10

# Fields to extract from a detail document, keyed by JSON path. All other fields are ignored.
DOCUMENT_SCHEMA = {
    "overview": "string",
    "tagline": "string",
    "budget": "bigint",
    "revenue": "bigint",
    "runtime": "int",
    "vote_average": "double",
    "vote_count": "bigint",
    "popularity": "double",
    "release_date": "string",
    "status": "string",
    "original_language": "string",
    "homepage": "string",
    "external_id": "string",
    "adult": "boolean",
    "video": "boolean",
    "genres": [{"id": "bigint", "name": "string"}],
    "production_companies": [{"name": "string"}],
    "production_countries": [{"name": "string"}],
    "spoken_languages": [{"english_name": "string"}],
    "credits.cast": [{"id": "bigint", "name": "string", "character": "string"}],
    "credits.crew": [
        {"id": "bigint", "name": "string", "job": "string", "department": "string"}
    ],
    "keywords.keywords": [{"name": "string"}],
}


def _first_crew_names(condition: str, n: int) -> str:
    return f"slice(filter(credits_crew, person -> {condition}), 1, {n}).name"


_CAST = f"slice(credits_cast, 1, {TOP_CAST})"
_DIRECTORS = "filter(credits_crew, person -> person.job = 'Director')"

# Flattened columns of an enriched movie, split into the three output groups.
MAIN_FIELDS = {
    "overview": "coalesce(overview, '')",
    "tagline": "coalesce(tagline, '')",
    "budget": "coalesce(budget, 0)",
    "revenue": "coalesce(revenue, 0)",
    "runtime": "runtime",
    "vote_average": "vote_average",
    "vote_count": "vote_count",
    "popularity": "popularity",
    "release_date": "release_date",
    "genre_names": "genres.name",
    "cast_names": f"{_CAST}.name",
    "directors": f"{_DIRECTORS}.name",
}
CREDIT_FIELDS = {
    "cast_ids": f"{_CAST}.id",
    "cast_characters": f"transform({_CAST}, person -> coalesce(person.character, ''))",
    "director_ids": f"{_DIRECTORS}.id",
    "producers": _first_crew_names("person.job = 'Producer'", 5),
    "writers": _first_crew_names("person.department = 'Writing'", 5),
    "cinematographers": _first_crew_names("person.job = 'Director of Photography'", 2),
    "composers": _first_crew_names(
        "person.department = 'Sound' AND contains(person.job, 'Composer')", 2
    ),
}
PRODUCTION_FIELDS = {
    "genre_ids": "genres.id",
    "companies": "production_companies.name",
    "countries": "production_countries.name",
    "languages": "spoken_languages.english_name",
    "keywords": "keywords_keywords.name",
    "status": "coalesce(status, '')",
    "original_language": "coalesce(original_language, '')",
    "homepage": "coalesce(homepage, '')",
    "external_id": "coalesce(external_id, '')",
    "adult": "coalesce(adult, false)",
    "video": "coalesce(video, false)",
}
SEARCH_COLUMNS = (
    "movie_id",
    "original_title",
    "clean_title",
    "release_year",
    "genres_original",
    "meta_id",
    "meta_title",
)


def get_latest_documents(
    fetches: DataFrame, meta_ids: DataFrame | None = None
) -> DataFrame:
    """Return the latest valid document per ``meta_id``, flattened and optionally restricted to ``meta_ids``.

    A failed fetch never supersedes an earlier valid one. Documents are flattened before ranking, so only the
    columns the caller selects are shuffled. The session must be configured with ``REQUIRED_SETTINGS``.
    """
    successful_fetches = repartition_small_scan(fetches.filter("http_status = 200"))
    if meta_ids is not None:
        successful_fetches = successful_fetches.join(meta_ids, "meta_id", "left_semi")
    parsed = successful_fetches.selectExpr(
        "meta_id", "fetched_at", f"{parse_json_object('payload')} AS document"
    )
    typed = parsed.selectExpr(
        "meta_id",
        "fetched_at",
        "document IS NULL AS is_broken",
        *(
            f"{extract_field('document', path, dtype)} AS {path.replace('.', '_')}"
            for path, dtype in DOCUMENT_SCHEMA.items()
        ),
    )
    fields = [
        f"{expr} AS {name}"
        for name, expr in (MAIN_FIELDS | CREDIT_FIELDS | PRODUCTION_FIELDS).items()
    ]
    flattened = typed.selectExpr("meta_id", "fetched_at", "is_broken", *fields)
    # Sort malformed payloads last. Filtering them out first would parse every payload twice.
    latest = first_per_group(
        flattened, ["meta_id"], ["is_broken", "-unix_micros(fetched_at)"]
    )
    return latest.filter("NOT is_broken").drop("is_broken")


def attach_best_search_hit(movies: DataFrame, search_hits: DataFrame) -> DataFrame:
    """Left join each cleaned movie to its top-ranked search hit."""
    titles = movies.selectExpr(
        "movie_id",
        "title AS original_title",
        "clean_title",
        "release_year",
        "genres AS genres_original",
    )
    best_hits = first_per_group(search_hits, ["movie_id"], ["hit_no"]).selectExpr(
        "movie_id", "meta_id", "coalesce(hit_title, '') AS meta_title"
    )
    return titles.join(best_hits, "movie_id", "left")


def attach_documents(searched: DataFrame, documents: DataFrame) -> DataFrame:
    """Left join each movie to its search hit's document and add the enrichment ``outcome``."""
    outcome = f"""CASE
        WHEN meta_id IS NULL THEN 'no_search_results'
        WHEN fetched_at IS NULL THEN 'details_fetch_failed'
        WHEN exists(concat(genre_names, cast_names, directors), name -> name IS NULL) THEN 'exception'
        ELSE '{ENRICHED}'
    END"""
    return searched.join(
        reshuffle_for_skew_join(documents), "meta_id", "left"
    ).selectExpr(
        *SEARCH_COLUMNS,
        *MAIN_FIELDS,
        *CREDIT_FIELDS,
        *PRODUCTION_FIELDS,
        "fetched_at",
        f"{outcome} AS outcome",
    )


def match_movies(
    movies: DataFrame, search_hits: DataFrame, fetches: DataFrame
) -> DataFrame:
    """Return one enrichment attempt per cleaned movie, with its top search hit, document and outcome."""
    return attach_documents(
        attach_best_search_hit(movies, search_hits), get_latest_documents(fetches)
    )


def enriched_movies(attempts: DataFrame) -> DataFrame:
    """Return the successfully enriched movies."""
    return attempts.filter(f"outcome = '{ENRICHED}'").drop("outcome")


def get_outcomes(attempts: DataFrame) -> DataFrame:
    """Return the outcome of each attempt. Movies with an ``exception`` outcome use their original title."""
    title = "if(outcome = 'exception', original_title, clean_title)"
    return attempts.selectExpr("movie_id", f"{title} AS title", "outcome", "meta_id")


def failed_movies(movie_outcomes: DataFrame) -> DataFrame:
    """Filter the output of ``get_outcomes`` to failures and rename ``outcome`` to ``reason``."""
    return movie_outcomes.filter(f"outcome != '{ENRICHED}'").withColumnRenamed(
        "outcome", "reason"
    )


def summarize(attempts: DataFrame) -> DataFrame:
    """Return one row with the success rate, outcome counts, and vote and overview length stats of enriched movies."""
    is_enriched = f"outcome = '{ENRICHED}'"
    with_length = attempts.selectExpr(
        "*", f"if({is_enriched}, nullif(length(overview), 0), NULL) AS text_length"
    )
    return with_length.selectExpr(
        "count(*) AS total_processed",
        *(
            f"count_if(outcome = '{outcome}') AS n_{outcome}"
            for outcome in (ENRICHED, *FAILURE_OUTCOMES)
        ),
        f"coalesce({percent(f'count_if({is_enriched})', 'count(*)')}, 0D) AS success_percent",
        f"avg(vote_average) FILTER (WHERE {is_enriched}) AS avg_vote_average",
        f"avg(vote_count) FILTER (WHERE {is_enriched}) AS avg_vote_count",
        "avg(text_length) AS length_mean",
        # The exact median stores one counter per distinct length instead of buffering rows.
        "median(text_length) AS length_median",
        "min(text_length) AS length_min",
        "max(text_length) AS length_max",
    )


def most_credited_actor(enriched: DataFrame) -> str | None:
    """Return the actor who appears in the most movies, breaking ties by name."""
    actor_counts = (
        enriched.selectExpr("explode(array_distinct(cast_names)) AS actor")
        .groupBy("actor")
        .count()
    )
    return actor_counts.selectExpr("min_by(actor, struct(-count, actor))").first()[0]


def find_movies(enriched: DataFrame, actor: str | None, genre: str | None) -> DataFrame:
    """Return the movies that feature ``actor`` or belong to ``genre``. Names must match exactly."""
    actor_literal, genre_literal = (
        f"string({literal(name)})" for name in (actor, genre)
    )
    return enriched.selectExpr(
        "movie_id",
        "meta_title",
        "release_year",
        f"{actor_literal} AS actor",
        f"array_contains(cast_names, {actor_literal}) IS TRUE AS has_actor",
        f"array_contains(genre_names, {genre_literal}) IS TRUE AS has_genre",
    ).filter("has_actor OR has_genre")
