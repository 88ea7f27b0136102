"""Content-based recommendations from the nearest neighbours of the movies a user liked.

Each rating expands to dozens of neighbours, so neighbour lists are kept out of the shuffle. Ratings are partitioned by
user with only a reference to the movie's offloaded list, and each task loads and explodes the lists batch by batch.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from reelwright.functions.arrays import (
    TIE_MARGIN,
    top_k_sparse,
    to_contiguous_array,
    flatten,
    owners,
)
from reelwright.functions.columns import literal, to_aliased_columns
from reelwright.functions.numbers import clip_rating, round_for_comparison
from reelwright.models.base import RatingPredictor
from reelwright.operators.cleaning import PAIR
from reelwright.operators.frames import union_tables
from reelwright.operators.partitioning import reshuffle_for_skew_join
from reelwright.operators.popularity import popular_fallback, broadcast_list_to_users
from reelwright.runtime.parking import OffloadedColumnReader, offload_columns
from reelwright.runtime.scratch import materialize
from reelwright.settings import DEFAULT_RATING, LIST_LENGTH, MAX_RATING, RELEVANT_RATING

# Number of neighbours per movie used for candidate generation and for rating prediction.
CANDIDATE_NEIGHBOURS = 20
PREDICTION_NEIGHBOURS = 50


@dataclass(frozen=True)
class NeighbourRecommender(RatingPredictor):
    """Recommender backed by any table of ``neighbours`` ranked by text or metadata similarity.

    If ``fallback_totals`` (per-movie rating totals) is set, users with no candidates get the popularity
    fallback list. Each liked movie contributes its top ``n_offered`` neighbours as candidates. If ``threshold``
    is set, neighbours with a lower similarity are ignored.
    """

    neighbours: DataFrame
    fallback_totals: DataFrame | None = None
    n_offered: int = CANDIDATE_NEIGHBOURS
    threshold: float | None = None

    def recommend(
        self,
        users: DataFrame,
        history: DataFrame,
        n: int = LIST_LENGTH,
        exclude_seen: bool = True,
    ) -> DataFrame:
        """Return personalized and fallback recommendations, with a ``source`` column of 'content' or 'popular'."""
        personalized = self.personal_lists(
            history.join(users, "user_id", "left_semi"), n, exclude_seen
        )
        return self.with_fallback(personalized, users, n)

    def personal_lists(
        self, history: DataFrame, n: int = LIST_LENGTH, exclude_seen: bool = True
    ) -> DataFrame:
        """Return the top ``n`` recommendations for each user in ``history`` with at least one candidate.

        A candidate's score is the sum of similarity * rating / MAX_RATING over the liked movies it is a neighbour of.
        """
        list_refs, claim = offload_columns(
            self._neighbour_lists(self.n_offered), "neighbours"
        )
        liked = (
            history.select(*PAIR, "rating")
            .filter(f"rating >= {RELEVANT_RATING}")
            .join(list_refs, "movie_id")
        )
        partitioned = _partition_by_user(
            (history if exclude_seen else history.limit(0)).select(*PAIR), liked
        )
        schema = partitioned.selectExpr(*PAIR, "rating AS score", "0 AS rank").schema
        return partitioned.mapInArrow(partial(_select_top_candidates, claim, n), schema)

    def with_fallback(
        self, personalized: DataFrame, users: DataFrame, n: int = LIST_LENGTH
    ) -> DataFrame:
        """Add the popularity fallback, if configured, for ``users`` with no personalized recommendations."""
        personalized = personalized.selectExpr("*", "'content' AS source")
        if self.fallback_totals is None:
            return personalized
        personalized = materialize(personalized)
        fallback_users = users.join(
            personalized.filter("rank = 1"), "user_id", "left_anti"
        )
        popular = broadcast_list_to_users(
            fallback_users, popular_fallback(self.fallback_totals, n)
        )
        return personalized.unionByName(popular.selectExpr("*", "'popular' AS source"))

    def predict(self, pairs: DataFrame, history: DataFrame) -> DataFrame:
        """Predict each rating as the similarity-weighted mean of the user's ratings of the movie's neighbours.

        The added ``basis`` column is 'neighbours' when that mean is available, or 'user_mean' or 'default'
        when the prediction falls back to the user's mean or the default rating.
        """
        list_refs, claim = offload_columns(
            self._neighbour_lists(PREDICTION_NEIGHBOURS), "neighbours"
        )
        partitioned = _partition_by_user(
            history.select(*PAIR, "rating"),
            pairs.select(*PAIR).join(list_refs, "movie_id"),
        )
        schema = partitioned.selectExpr(*PAIR, "rating AS similarity", "rating").schema
        weighted_means = (
            partitioned.mapInArrow(partial(_find_rated_neighbours, claim), schema)
            .filter("similarity > 0")
            .groupBy(*PAIR)
            .agg(
                *to_aliased_columns(
                    weighted=clip_rating("sum(similarity * rating) / sum(similarity)")
                )
            )
        )
        user_means = reshuffle_for_skew_join(
            history.groupBy("user_id").agg(*to_aliased_columns(user_mean="avg(rating)"))
        )
        return (
            pairs.join(user_means, "user_id", "left")
            .join(weighted_means, PAIR, "left")
            .selectExpr(
                *pairs.columns,
                f"coalesce(weighted, user_mean, {DEFAULT_RATING}D) AS prediction",
                "nvl2(weighted, 'neighbours', nvl2(user_mean, 'user_mean', 'default')) AS basis",
            )
        )

    def _neighbour_lists(self, max_neighbours: int) -> DataFrame:
        """Collect neighbours into one row per movie, so that ratings are joined before the lists are exploded."""
        nearest = self.neighbours.filter(f"rank <= {max_neighbours}")
        if self.threshold is not None:
            nearest = nearest.filter(
                f"{round_for_comparison('similarity')} >= {literal(self.threshold)}"
            )
        agg_exprs = to_aliased_columns(
            neighbours="collect_list(struct(bigint(neighbour_id) AS id, double(similarity) AS similarity))"
        )
        return nearest.groupBy("movie_id").agg(*agg_exprs)


def _partition_by_user(without_lists: DataFrame, with_lists: DataFrame) -> DataFrame:
    """Union the inputs, then partition and sort by user. Each user's rows without a neighbour list come first."""
    combined = union_tables([without_lists, with_lists]).selectExpr(
        "user_id", "bigint(movie_id) AS movie_id", "double(rating) AS rating", "parked"
    )
    return combined.repartition("user_id").sortWithinPartitions(
        "user_id", combined["parked"].isNotNull()
    )


def _explode_neighbours(
    claim: OffloadedColumnReader, batch: pa.RecordBatch
) -> tuple[pa.Table, pa.Table]:
    """Return the rows without a list, and the rest exploded to one row per ``neighbour_id`` with its ``similarity``."""
    rows = pa.table(batch).drop_columns("parked")
    has_list = batch["parked"].is_valid()
    neighbours, offsets = flatten(claim(batch["parked"].filter(has_list))["neighbours"])
    ids, similarities = neighbours.flatten()
    exploded = (
        rows.filter(has_list).take(owners(offsets)).append_column("neighbour_id", ids)
    )
    return rows.filter(pc.invert(has_list)), exploded.append_column(
        "similarity", similarities
    )


def _last_user_mask(rows: pa.Table, batch: pa.RecordBatch) -> pa.ChunkedArray:
    """Return a mask selecting the batch's last user, whose rows may continue in the next batch."""
    return pc.is_in(rows["user_id"], batch["user_id"][-1:])


def _find_rated_neighbours(
    claim: OffloadedColumnReader, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each requested user-movie pair, yield the similarity and rating of every neighbour the user rated."""
    carryover = []
    for batch in batches:
        batch_ratings, neighbours = _explode_neighbours(claim, batch)
        ratings = pa.concat_tables([*carryover, batch_ratings])
        if neighbours.num_rows and ratings.num_rows:
            queries = neighbours.drop_columns("rating")
            matched = queries.join(
                ratings, ["user_id", "neighbour_id"], PAIR, "inner", use_threads=False
            )
            yield from matched.select(
                [*PAIR, "similarity", "rating"]
            ).combine_chunks().to_batches()
        carryover = [ratings.filter(_last_user_mask(ratings, batch))]


def _select_top_candidates(
    claim: OffloadedColumnReader, n: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum and rank candidate scores. A user spanning many batches carries over only one partial sum per candidate."""
    pending, n_carryover = [], 0
    for batch in batches:
        seen, candidates = _explode_neighbours(claim, batch)
        # Score already rated movies as -inf so that they are filtered out after aggregation.
        exclusions = [
            seen["user_id"],
            seen["movie_id"],
            np.full(seen.num_rows, -np.inf),
        ]
        scores = pc.divide(
            pc.multiply(candidates["similarity"], candidates["rating"]),
            float(MAX_RATING),
        )
        contributions = [candidates["user_id"], candidates["neighbour_id"], scores]
        pending += [
            pa.table(columns, [*PAIR, "score"])
            for columns in (exclusions, contributions)
        ]
        if sum(map(len, pending)) > 2 * n_carryover:
            is_last_user = _last_user_mask(sums := _sum_scores(pending), batch)
            yield from _rank_candidates(sums.filter(pc.invert(is_last_user)), n)
            pending = [sums.filter(is_last_user)]
            n_carryover = len(pending[0])
    if pending:
        yield from _rank_candidates(_sum_scores(pending), n)


def _sum_scores(score_tables: list[pa.Table]) -> pa.Table:
    sums = (
        pa.concat_tables(score_tables)
        .group_by(PAIR, use_threads=False)
        .aggregate([("score", "sum")])
    )
    return sums.select([*PAIR, "score_sum"]).rename_columns([*PAIR, "score"])


def _rank_candidates(sums: pa.Table, n: int) -> list[pa.RecordBatch]:
    """Return each user's top ``n`` candidates with their ``rank``, excluding those with a non-finite score."""
    candidates = sums.filter(pc.is_finite(sums["score"]))
    if not candidates.num_rows or n < 1:
        return []
    users = to_contiguous_array(candidates["user_id"]).dictionary_encode()
    rows, movies, scores = map(
        np.asarray, (users.indices, candidates["movie_id"], candidates["score"])
    )
    rows, movies, scores = top_k_sparse(
        rows, movies, scores, n, _top_n_thresholds(rows, scores, n)
    )
    ranks = (np.arange(1, len(rows) + 1) - rows.searchsorted(rows)).astype(np.int32)
    return [
        pa.record_batch(
            [users.dictionary.take(rows), movies, scores, ranks],
            [*PAIR, "score", "rank"],
        )
    ]


def _top_n_thresholds(rows: np.ndarray, scores: np.ndarray, n: int) -> np.ndarray:
    """Return a cutoff just below each row's n-th highest score (or its lowest). Scores are quantized to sort fast."""
    step = (np.ptp(scores) + 1) / 2**31
    counts = np.bincount(rows)
    sorted_keys = np.sort(
        rows.astype(np.int64) << 32 | ((scores.max() - scores) / step).astype(np.int64)
    )
    n_steps = (
        sorted_keys[np.cumsum(counts) - counts + np.minimum(counts, n) - 1] & 0xFFFFFFFF
    )
    return scores.max() - (n_steps + 2) * step - TIE_MARGIN
