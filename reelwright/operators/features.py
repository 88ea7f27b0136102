"""Categorical and numeric features of enriched movies."""

from itertools import product

from pyspark.sql import DataFrame

from reelwright.functions.columns import to_aliased_columns, collect_sorted_list
from reelwright.functions.numbers import is_finite, percent, ratio, ratio_or_zero
from reelwright.operators.frames import union_tables, with_totals
from reelwright.operators.partitioning import reshuffle_for_skew_join
from reelwright.operators.ranking import exact_medians
from reelwright.operators.sampling import index_ids
from reelwright.operators.vectors import build_unit_vectors

# Number of top-billed actors used as features.
LEADING_ACTORS = 5
# Default release year for new movies that have none.
DEFAULT_NEW_YEAR = 2020

# SQL predicates that check whether each feature input is populated.
AVAILABILITY_CHECKS = {
    "overview": "overview != ''",
    "cast_names": "size(cast_names) > 0",
    "directors": "size(directors) > 0",
    "genre_names": "size(genre_names) > 0",
    "vote_average": "vote_average IS NOT NULL",
    "runtime": "runtime IS NOT NULL",
    "budget": "budget > 0",
    "revenue": "revenue > 0",
}

NUMERIC_INPUTS = (
    "vote_average",
    "vote_count",
    "popularity",
    "runtime",
    "budget",
    "revenue",
    "release_year",
)
NUMERIC_FEATURES = tuple(f"z_{name}" for name in NUMERIC_INPUTS)
CONTENT_INPUTS = (
    "genre_names",
    "cast_names",
    "directors",
    "release_year",
    "vote_average",
    "runtime",
)

_LOG_SCALED = {"vote_count", "popularity", "budget", "revenue"}
_LABEL_LISTS = {
    "genre": "genre_names",
    "actor": f"slice(cast_names, 1, {LEADING_ACTORS})",
    "director": "directors",
}


def availability(enriched: DataFrame) -> DataFrame:
    """Compute the count and percentage of movies that have each feature input populated."""
    counts = ", ".join(
        f"'{feature}', count_if({predicate})"
        for feature, predicate in AVAILABILITY_CHECKS.items()
    )
    return (
        enriched.selectExpr(f"map({counts}) AS counts", "count(*) AS n_movies")
        .selectExpr("explode(counts) AS (feature, n_available)", "n_movies")
        .selectExpr("*", f"{percent('n_available', 'n_movies')} AS percent_available")
    )


def genre_order(enriched: DataFrame) -> DataFrame:
    """Assign each distinct genre its ``flag_index`` in the multi-hot vector."""
    return index_ids(
        enriched.selectExpr("explode(genre_names) AS genre"), "genre", "flag_index"
    )


def genre_flags(enriched: DataFrame, genre_index: DataFrame) -> DataFrame:
    """Multi-hot encode each movie's genres using the index from ``genre_order``."""
    flags = "transform(all_genres, genre -> int(array_contains(genre_names, genre) IS TRUE))"
    return (
        with_totals(
            enriched,
            genre_index.agg(
                *to_aliased_columns(
                    all_genres=collect_sorted_list("genre", "flag_index")
                )
            ),
        )
        .selectExpr("movie_id", f"{flags} AS flags")
        .selectExpr("*", "size(array_remove(flags, 0)) AS n_genres")
    )


def fit_scaler(enriched: DataFrame) -> DataFrame:
    """Compute each numeric feature's mean and population standard deviation (exactly 0 for constant features)."""
    stat_exprs = []
    for name, feature in zip(NUMERIC_INPUTS, NUMERIC_FEATURES):
        value = _numeric_input(name)
        stddev = f"if(min({value}) = max({value}), 0D, stddev_pop({value}))"
        stat_exprs.append(
            f"struct('{feature}' AS feature, avg({value}) AS mean, {stddev} AS deviation)"
        )
    return enriched.selectExpr(f"array({', '.join(stat_exprs)}) AS moments").selectExpr(
        "inline(moments)"
    )


def standardize(enriched: DataFrame, scaler: DataFrame) -> DataFrame:
    """Convert numeric inputs to z-scores after filling nulls with 0 and log-transforming long-tailed inputs."""
    stats = scaler.selectExpr(
        "map_from_entries(collect_list(struct(feature, struct(mean, deviation)))) AS moments"
    )
    z_scores = {
        feature: ratio_or_zero(
            f"{_numeric_input(name)} - moments.{feature}.mean",
            f"moments.{feature}.deviation",
        )
        for name, feature in zip(NUMERIC_INPUTS, NUMERIC_FEATURES)
    }
    return with_totals(enriched, stats).select(
        "movie_id", *to_aliased_columns(**z_scores)
    )


def correlations(z_scores: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of every ordered feature pair, or null if either feature is constant."""
    # Z-scores are already centred, so sums of products are sufficient.
    pairs = list(product(NUMERIC_FEATURES, repeat=2))
    product_sums = z_scores.selectExpr(
        *(f"sum({a} * {b}) AS {a}_{b}" for a, b in pairs if a <= b)
    )
    stack_args = ", ".join(
        f"'{a}', '{b}', {min(a, b)}_{max(a, b)}, {a}_{a}, {b}_{b}" for a, b in pairs
    )
    return product_sums.selectExpr(
        f"stack({len(pairs)}, {stack_args}) AS (feature_a, feature_b, product, square_a, square_b)"
    ).selectExpr(
        "feature_a",
        "feature_b",
        f"{ratio('product', 'sqrt(square_a * square_b)')} AS correlation",
    )


def content_cells(enriched: DataFrame) -> DataFrame:
    """Return one row per movie and feature: genres, leading actors, directors, and scaled year, vote and runtime."""
    medians = exact_medians(
        enriched,
        usual_year="release_year",
        usual_vote="vote_average",
        usual_runtime="runtime",
    )
    return union_tables(
        [
            _label_cells(enriched),
            _numeric_cells(with_totals(enriched, medians), enriched),
        ]
    )


def new_movie_cells(new_movies: DataFrame, enriched: DataFrame) -> DataFrame:
    """Build ``content_cells`` for new movies using the catalogue's scaling, dropping labels not in the catalogue."""
    known_labels = reshuffle_for_skew_join(
        _label_cells(enriched).select("kind", "feature").distinct()
    )
    labels = _label_cells(new_movies).join(
        known_labels, ["kind", "feature"], "left_semi"
    )
    with_defaults = new_movies.selectExpr(
        "*",
        f"{DEFAULT_NEW_YEAR}D AS usual_year",
        "0D AS usual_vote",
        "0D AS usual_runtime",
    )
    return union_tables([_numeric_cells(with_defaults, enriched), labels])


def content_vectors(cells: DataFrame) -> DataFrame:
    """Build unit vectors from ``content_cells``. A person's actor and director credits are separate features."""
    return build_unit_vectors(
        cells.selectExpr("movie_id", "concat(kind, ':', feature) AS feature", "value")
    )


def metadata_vectors(cells: DataFrame) -> DataFrame:
    """Build unit vectors from genre and numeric features only."""
    return content_vectors(cells.filter("kind IN ('genre', 'number')"))


def validation_report(
    text_vectors: DataFrame,
    vocabulary: DataFrame,
    contributors: DataFrame,
    flags: DataFrame,
    z_scores: DataFrame,
) -> DataFrame:
    """Return a one-row report on feature sparsity, coverage and validity, with an overall quality grade.

    ``contributors`` must have ``n_actors`` and ``n_directors`` per movie, as the movie embeddings do, and
    ``flags`` must have ``n_genres`` per movie.
    """
    n_non_finite = " + ".join(
        f"count_if(NOT {is_finite(feature)})" for feature in NUMERIC_FEATURES
    )
    counts = with_totals(
        flags.selectExpr("count(*) AS n_movies", "avg(n_genres) AS genres_per_movie"),
        text_vectors.selectExpr(
            "count(*) AS n_docs",
            "sum(size(weights)) AS n_weights",
            "max(array_max(weights)) AS max_weight",
        ),
        vocabulary.selectExpr("count(*) AS n_terms"),
        contributors.selectExpr(
            "count_if(n_actors + n_directors = 0) AS zero_embeddings"
        ),
        z_scores.selectExpr(f"{n_non_finite} AS bad_numbers"),
    )
    metrics = counts.selectExpr(
        "n_movies",
        "n_docs",
        "n_terms",
        f"1 - {ratio('n_weights', 'double(n_docs) * n_terms')} AS text_sparsity",
        f"{ratio('n_weights', 'n_docs')} AS terms_per_doc",
        "max_weight",
        f"{percent('n_docs', 'n_movies')} AS text_coverage",
        "zero_embeddings",
        "genres_per_movie",
        "bad_numbers",
    )
    embedding_coverage = f"1 - {ratio('zero_embeddings', 'n_movies')}"
    scores = f"array_compact(array(1 - text_sparsity, {embedding_coverage}, if(bad_numbers = 0, 1D, 0.8D)))"
    quality = f"aggregate({scores}, 0D, (total, mark) -> total + mark) / size({scores})"
    grade = """CASE WHEN quality >= 0.9D THEN 'Excellent' WHEN quality >= 0.7D THEN 'Good'
        WHEN quality >= 0.5D THEN 'Fair' ELSE 'Poor' END"""
    return metrics.selectExpr("*", f"{quality} AS quality").selectExpr(
        "*", f"{grade} AS grade"
    )


def _numeric_input(name: str) -> str:
    value = f"coalesce(double({name}), 0D)"
    return f"log1p(greatest({value}, 0D))" if name in _LOG_SCALED else value


def _label_cells(movies: DataFrame) -> DataFrame:
    map_args = ", ".join(f"'{kind}', {expr}" for kind, expr in _LABEL_LISTS.items())
    return movies.selectExpr(
        "movie_id", f"explode(map({map_args})) AS (kind, names)"
    ).selectExpr(
        "movie_id",
        "kind",
        "explode(array_distinct(array_compact(names))) AS feature",
        "1D AS value",
    )


def _numeric_cells(movies: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Scale year and runtime to the catalogue's ranges and divide vote by 10. Nulls are imputed from ``usual_*``."""
    ranges = catalogue.selectExpr(
        "min(release_year) AS first_year",
        "max(release_year) AS last_year",
        "max(runtime) AS longest",
    )
    year = ratio_or_zero(
        "coalesce(release_year, usual_year) - first_year", "last_year - first_year"
    )
    vote = ratio_or_zero("coalesce(vote_average, usual_vote)", 10)
    runtime = ratio_or_zero("coalesce(runtime, usual_runtime)", "longest")
    stack_expr = f"stack(3, 'year', {year}, 'vote', {vote}, 'runtime', {runtime}) AS (feature, value)"
    return with_totals(movies, ranges).selectExpr(
        "movie_id", "'number' AS kind", stack_expr
    )
