"""Tokenization and TF-IDF vectorization of movie overviews."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwright.functions.columns import to_aliased_columns, collect_sorted_list
from reelwright.functions.numbers import descending_sort_key
from reelwright.functions.text import bigrams, tokenize_letters
from reelwright.operators.frames import with_totals
from reelwright.operators.partitioning import repartition_by_key
from reelwright.operators.ranking import top_overall
from reelwright.operators.vectors import build_unit_vectors

MIN_TOKEN_LENGTH = 3
MAX_TERMS = 5000


def tokenize(movies: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Tokenize and lemmatize each non-empty overview, preserving word order and removing stop words."""
    # Repartition before exploding so that regrouping the words by movie needs no further shuffle.
    words = repartition_by_key(movies.filter("overview != ''"), "movie_id").selectExpr(
        "movie_id",
        f"posexplode_outer({tokenize_letters('overview', MIN_TOKEN_LENGTH)}) AS (place, word)",
    )
    tokens = words.join(lexicon, "word", "left").selectExpr(
        "movie_id", "place", "if(is_stop, NULL, coalesce(lemma, word)) AS token"
    )
    return tokens.groupBy("movie_id").agg(
        *to_aliased_columns(tokens=collect_sorted_list("token", "place"))
    )


def fit_vocabulary(
    documents: DataFrame,
    max_terms: int = MAX_TERMS,
    min_docs: int = 2,
    max_doc_fraction: float = 0.8,
) -> DataFrame:
    """Select the most frequent unigrams and bigrams within the document frequency bounds and compute their IDF."""
    terms = _term_counts(documents).filter("term IS NOT NULL")
    counts = terms.groupBy("term").agg(
        *to_aliased_columns(doc_count="count(*)", term_count="sum(occurrences)")
    )
    eligible_terms = with_totals(
        counts, documents.selectExpr("count(*) AS n_docs")
    ).filter(f"doc_count BETWEEN {min_docs} AND {max_doc_fraction} * n_docs")
    top_terms = eligible_terms.orderBy(F.desc("term_count"), "term").limit(max_terms)
    return top_overall(top_terms, ["term"], max_terms).selectExpr(
        "term",
        "rank - 1 AS term_index",
        "doc_count",
        "term_count",
        "ln((1 + n_docs) / (1 + doc_count)) + 1 AS idf",
    )


def text_vectors(documents: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Build each document's TF-IDF unit vector over ``term_index``; empty if it has no vocabulary terms."""
    counts_with_idf = _term_counts(documents).join(vocabulary, "term", "left")
    return build_unit_vectors(
        counts_with_idf.selectExpr(
            "movie_id", "term_index AS feature", "occurrences * idf AS value"
        )
    )


def term_weights(vectors: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Explode text vectors into one row per movie and term."""
    entries = vectors.selectExpr(
        "movie_id", "inline(arrays_zip(features, weights)) AS (term_index, weight)"
    )
    return entries.join(vocabulary, "term_index").select("movie_id", "term", "weight")


def rank_terms(vocabulary: DataFrame, weights: DataFrame) -> DataFrame:
    """Rank vocabulary terms by the sum of their ``term_weights``."""
    totals = vocabulary.join(
        weights.groupBy("term").agg(*to_aliased_columns(total_weight="sum(weight)")),
        "term",
    )
    return top_overall(
        totals,
        [descending_sort_key("total_weight"), "term_index"],
        vocabulary.count(),
        "weight_rank",
    )


def _term_counts(documents: DataFrame) -> DataFrame:
    """Count the ``occurrences`` of each unigram and bigram per document. Empty documents yield one null row.

    Counts come from run-length encoding each document's sorted terms, which avoids a shuffle.
    """
    run_ends = "array_compact(transform(terms, (term, index) -> if(term = get(terms, index + 1), NULL, index)))"
    runs = "transform(ends, (index, run) -> struct(terms[index], index - coalesce(get(ends, run - 1), -1)))"
    return (
        documents.selectExpr(
            "movie_id", f"sort_array(concat(tokens, {bigrams('tokens')})) AS terms"
        )
        .selectExpr("*", f"{run_ends} AS ends")
        .selectExpr("movie_id", f"inline_outer({runs}) AS (term, occurrences)")
    )
