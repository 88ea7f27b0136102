"""Input tables of a data directory and the intermediate tables shared across queries."""

from collections.abc import Callable
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from reelwright.errors import MissingInputError
from reelwright.functions.columns import literal
from reelwright.functions.times import as_utc
from reelwright.operators import (
    cleaning,
    enrichment,
    exploration,
    features,
    genres,
    quality,
    splits,
    tfidf,
)
from reelwright.runtime.scratch import materialize, materialize_result
from reelwright.runtime.session import (
    apply_required_settings,
    run_concurrently,
    get_configured_time,
)
from reelwright.settings import AS_OF, RECENT_FROM, SCORED_AT
from reelwright.sources.store import Store
from reelwright.sources.tables import read_table


class InputTables:
    """Lazily builds and memoizes input tables. Materialized tables are computed on first access.

    Raw ``tables`` passed by name override those in ``folder``. The folder may also be a store: if a raw
    table is missing, the cleaned or enriched table published there by an earlier job is used instead.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        as_of: datetime | None = None,
        **tables: DataFrame,
    ):
        self.spark = apply_required_settings(spark)
        self.folder = folder
        self._raw = tables
        self.as_of = (
            as_utc(as_of) if as_of else get_configured_time(self.spark, "asOf", AS_OF)
        )

    @property
    def is_after_scoring(self) -> str:
        """SQL predicate for cleaned ratings that the deployed models had not seen at scoring time."""
        return f"(rated_at >= {literal(get_configured_time(self.spark, 'scoredAt', SCORED_AT))})"

    @property
    def is_recent(self) -> str:
        """SQL predicate for cleaned ratings in the drift detection window."""
        return f"(rated_at >= {literal(get_configured_time(self.spark, 'recentFrom', RECENT_FROM))})"

    def raw(self, name: str) -> DataFrame:
        """Return a raw input table by name."""
        if name not in self._raw:
            self._raw[name] = read_table(self.spark, self.folder, name)
        return self._raw[name]

    def quality_report(self) -> DataFrame:
        """Report what cleaning removes from the raw ratings and movies."""
        return quality.quality_report(
            self.raw("ratings"), self.raw("movies"), self.as_of
        )

    @cached_property
    def ratings(self) -> DataFrame:
        """The cleaned ratings."""
        return self._derived(
            "clean_ratings",
            lambda: cleaning.clean_ratings(self.raw("ratings"), self.as_of),
        )

    @cached_property
    def stored_ratings(self) -> DataFrame:
        """The user, movie and rating columns of the cleaned ratings, materialized for repeated reads."""
        return materialize(self.ratings.select(*cleaning.PAIR, "rating"))

    def stored_split(
        self, split_fn: Callable[[DataFrame], DataFrame] = splits.split_random
    ) -> DataFrame:
        """Materialize the ``stored_ratings`` columns plus ``split`` on each call, deleting intermediate copies."""
        ratings = self.ratings.select(*cleaning.PAIR, "rating")
        return materialize_result(self.spark, lambda: split_fn(materialize(ratings)))

    @cached_property
    def movie_totals(self) -> DataFrame:
        """The count and sum of cleaned ratings per movie."""
        return exploration.movie_totals(self.ratings)

    @cached_property
    def movies(self) -> DataFrame:
        """The cleaned movies."""
        return self._catalogue.drop(*genres.GENRE_COLUMNS)

    @cached_property
    def genres(self) -> DataFrame:
        """The normalized genres of the cleaned movies."""
        if set(genres.GENRE_COLUMNS) <= set(self._catalogue.columns):
            return self._catalogue.select("movie_id", *genres.GENRE_COLUMNS)
        return genres.normalize_genres(self._catalogue, self.raw("genre_aliases"))

    @cached_property
    def attempts(self) -> DataFrame:
        """Every cleaned movie with its lookup result from the metadata service."""
        loaders = (
            lambda: self.movies,
            lambda: self.raw("search_hits"),
            lambda: self.raw("movie_details"),
        )
        return enrichment.match_movies(*run_concurrently(self.spark, *loaders))

    @cached_property
    def enriched(self) -> DataFrame:
        """The successfully enriched movies."""
        return self._derived(
            "enriched_movies", lambda: enrichment.enriched_movies(self.attempts)
        )

    def stored_enriched(self, *columns: str) -> DataFrame:
        """Materialize ``movie_id`` and the given columns of the enriched movies."""
        return materialize(self.enriched.select("movie_id", *columns))

    def keep_enriched(self, *columns: str) -> DataFrame:
        """Replace ``enriched`` with a materialized projection of the given columns for all later derivations."""
        self.enriched = self.stored_enriched(*dict.fromkeys(columns))
        return self.enriched

    @cached_property
    def documents(self) -> DataFrame:
        """The tokenized overviews, materialized."""
        return materialize(tfidf.tokenize(self.enriched, self.raw("lexicon")))

    @cached_property
    def vocabulary(self) -> DataFrame:
        """The vocabulary fitted on the overviews, materialized."""
        return materialize(tfidf.fit_vocabulary(self.documents))

    @cached_property
    def text_vectors(self) -> DataFrame:
        """The TF-IDF vectors of the overviews, materialized."""
        return materialize(tfidf.text_vectors(self.documents, self.vocabulary))

    @cached_property
    def content_cells(self) -> DataFrame:
        """The genre, people and scaled numeric features of the enriched movies."""
        return features.content_cells(self.stored_enriched(*features.CONTENT_INPUTS))

    @cached_property
    def metadata_vectors(self) -> DataFrame:
        """The vectors of genre and numeric features, materialized."""
        return materialize(features.metadata_vectors(self.content_cells))

    @cached_property
    def _catalogue(self) -> DataFrame:
        return self._derived(
            "clean_movies",
            lambda: cleaning.clean_movies(self.raw("movies"), self.as_of),
        )

    def _derived(self, name: str, derive: Callable[[], DataFrame]) -> DataFrame:
        try:
            return derive()
        except MissingInputError:
            if name in (store := Store(self.spark, self.folder)):
                return store.table(name)
            raise
