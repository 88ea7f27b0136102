"""Detect license notices in documents by diagonal voting, using only Spark SQL functions.

Each word k-gram of a document is hashed and joined to the positions where it occurs in a template. A hit votes for
its *diagonal*: its position in the document minus its position in the template. An exact copy puts all its votes on
one diagonal, and each inserted or deleted word shifts the remaining votes to an adjacent one. Neighbouring diagonals
are therefore merged into a band around the one with the most votes, and bands with enough votes are verified by
edit distance.

Hits are compared word by word to rule out hash collisions, so a diagonal with all votes is an exact copy and needs no
further verification. Documents are re-read only to verify the other bands. Group sizes are bounded by the number of
votes in a single document.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.functions.columns import literal, to_aliased_columns
from reelwright.llm.corpus import ROW_KEY, row_key, text_or_empty
from reelwright.llm.license_texts import NOTICES, PHRASES
from reelwright.llm.shared_storage import store
from reelwright.operators.ranking import first_per_group

# A word is a sequence of ASCII letters, ASCII digits and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Broadcast threshold, in total template words. Above it, templates are joined with a sort-merge join.
BROADCAST_WORDS = 500_000

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_DOCUMENT_KEY = ", ".join(ROW_KEY)
# To compute word-level edit distance, each distinct template word is encoded as a code point above this one.
_FIRST_SYMBOL = 0x10000
_MATCH_TYPE = "struct<first_word: bigint, end_word: bigint, label: string, template: string, similarity: double>"


def standard_templates(spark: SparkSession, min_similarity: float = 0.8) -> DataFrame:
    """Return templates for ``PHRASES`` (exact match, named by their text) and the ``NOTICES`` of common licenses."""
    phrases = [
        (phrase, label, phrase, 1.0)
        for label, variants in PHRASES.items()
        for phrase in variants
    ]
    notices = [
        (f"{label} notice", label, text, min_similarity)
        for label, text in NOTICES.items()
    ]
    rows = [
        dict(zip(("template", "label", "text", "min_similarity"), row))
        for row in phrases + notices
    ]
    return spark.sql(f"SELECT inline({literal(rows)})")


def scan_licenses(
    docs: DataFrame,
    templates: DataFrame,
    gram_words: int = 3,
    broadcast_words: int = BROADCAST_WORDS,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and license ``matches``, ordered by position, for each document row.

    ``templates`` has a name (``template``), a ``label``, a ``text`` and a ``min_similarity`` threshold, where null
    requires an exact match. Each match holds its template and label, the zero-based ``first_word`` and ``end_word``
    of its span, and its ``similarity``: 1 - word edits / template word count. Matching is case-insensitive for A-Z.
    A match must contain ``gram_words`` consecutive unedited words, capped at the length of the shortest template.
    Every occurrence of an exact template is reported. Where fuzzy matches share a span, only the most similar is
    kept, with ties broken by longest template and then by name.

    Null and empty texts have no words and match nothing, in both documents and templates. Duplicate documents each
    produce a row, while templates are deduplicated. Other columns are ignored, and empty input returns no rows.
    Each text is scanned whole, so memory use is proportional to its length.
    """
    prepared_templates = store(_prepare_templates(templates))
    min_words, total_words = prepared_templates.selectExpr(
        "min(size(words))", "nvl(sum(size(words)), 0)"
    ).first()
    k = min(gram_words, min_words or gram_words)
    with_join_hint = (
        F.broadcast if total_words <= broadcast_words else lambda df: df.hint("merge")
    )

    doc_grams = _grams(
        docs.select(*row_key(), _tokenize_text().alias("words")), k, "at"
    )
    template_grams = _grams(
        prepared_templates.select(
            "template_key", "max_edits", "n_template_words", "words"
        ),
        k,
        "place",
    )
    # Express equality as two inequalities so Spark keeps the words out of the join key and joins on the hash alone.
    grams_equal = "gram <= template_gram AND gram >= template_gram"
    hits = doc_grams.join(
        with_join_hint(template_grams.withColumnRenamed("gram", "template_gram")),
        "hash",
    ).filter(grams_equal)

    encoded_templates = prepared_templates.selectExpr(
        "template_key", "template", "label", "words AS template_words", "spelling"
    )
    spans = _select_best_per_span(
        _verify_bands(
            store(_find_candidate_bands(hits, k)),
            docs,
            with_join_hint(encoded_templates),
            k,
        )
    )
    match_expr = f"CAST(struct(first_word, end_word, label, template, similarity) AS {_MATCH_TYPE})"
    doc_matches = store(
        spans.groupBy(*ROW_KEY).agg(
            *to_aliased_columns(matches=f"sort_array(collect_list({match_expr}))")
        )
    )

    n_words = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("bigint")
    docs_with_matches = docs.select(
        "doc_id", *row_key(), n_words.alias("n_words")
    ).join(doc_matches, ROW_KEY, "left")
    return docs_with_matches.selectExpr(
        "doc_id", "n_words", "nvl(matches, array()) AS matches"
    )


def _tokenize_text() -> Column:
    return F.regexp_extract_all(
        F.translate(text_or_empty(), _CAPITALS, _CAPITALS.lower()),
        F.lit(WORD_PATTERN),
        0,
    )


def _prepare_templates(templates: DataFrame) -> DataFrame:
    """Return deduplicated templates with their ``words``, encoded words (``spelling``) and maximum edit distance."""
    similarity_threshold = F.expr(
        "greatest(0D, least(1D, nvl(double(min_similarity), 1D)))"
    ).alias("least")
    name_cols = (F.col(name).cast("string") for name in ("template", "label"))
    return (
        templates.select(
            *name_cols, similarity_threshold, _tokenize_text().alias("words")
        )
        .filter("size(words) > 0")
        .distinct()
        .selectExpr(
            "* EXCEPT (least)",
            "xxhash64(template IS NULL, template, label, least, words) AS template_key",
            "size(words) AS n_template_words",
            "int(floor(round((1 - least) * size(words), 9))) AS max_edits",
            f"{_encode_words('words', 'words')} AS spelling",
        )
    )


def _grams(texts: DataFrame, k: int, place: str) -> DataFrame:
    """Explode ``words`` into one row per k-gram: its position (named by ``place``), the ``gram`` and its ``hash``."""
    shifted_slices = (
        f"slice(words, {offset + 1}, greatest(0, size(words) - {k - 1}))"
        for offset in range(k)
    )
    grams = texts.selectExpr(
        "* EXCEPT (words)",
        f"posexplode(arrays_zip({', '.join(shifted_slices)})) AS (`{place}`, gram)",
    )
    return grams.withColumn("hash", F.xxhash64("gram"))


def _find_candidate_bands(hits: DataFrame, k: int) -> DataFrame:
    """Return a band for each diagonal with the most votes among its neighbours, if their total meets the minimum.

    Diagonals are neighbours if they are at most ``max_edits`` apart. Each edit invalidates at most ``k`` k-grams,
    which gives a lower bound on a match's votes. ``is_copy`` is true if the band's ``diagonal`` has all votes.
    ``head`` and ``tail`` are its first and last hits by template position, with ties broken by the diagonal
    with more votes.
    """
    diagonals = hits.groupBy(
        *ROW_KEY,
        "template_key",
        "max_edits",
        "n_template_words",
        F.expr("`at` - place").alias("diagonal"),
    ).agg(F.collect_set("place").alias("places"))
    min_votes = f"n_template_words - {k - 1} - {k} * max_edits"
    doc_template_window = f"PARTITION BY {_DOCUMENT_KEY}, template_key"
    # Window frame bounds must be constant, so scale the diagonals by the maximum edit distance.
    band_window = f"{doc_template_window} ORDER BY diagonal / (max_edits + 0.5D) RANGE BETWEEN 1 PRECEDING AND 1 FOLLOWING"
    hit_expr = "struct(place, diagonal + place AS word, size(places) AS strength)"
    return (
        diagonals.repartition(*ROW_KEY)
        .selectExpr("*", f"sum(size(places)) OVER ({doc_template_window}) AS all_votes")
        .filter(f"all_votes >= {min_votes}")
        .selectExpr(
            "*",
            f"sum(size(places)) OVER ({band_window}) AS votes",
            f"max_by(diagonal, struct(size(places), -diagonal)) OVER ({band_window}) AS peak",
            f"collect_list(transform(places, place -> {hit_expr})) OVER ({band_window}) AS neighbours",
        )
        .filter(f"diagonal = peak AND votes >= {min_votes}")
        .selectExpr(
            *ROW_KEY,
            "template_key",
            "max_edits",
            "n_template_words",
            "diagonal",
            f"size(places) = n_template_words - {k - 1} AS is_copy",
            "array_min(transform(flatten(neighbours), h -> struct(h.place, -h.strength AS weakness, h.word))) AS head",
            "array_max(transform(flatten(neighbours), h -> struct(h.place, h.strength, h.word))) AS tail",
        )
    )


def _verify_bands(
    bands: DataFrame, docs: DataFrame, encoded_templates: DataFrame, k: int
) -> DataFrame:
    """Return the span and ``similarity`` of each materialized band that is within ``max_edits`` of its template.

    A span runs from a band's head to its tail, extended at each end by the number of words that best matches the
    part of the template before the head or after the tail.
    """
    exact_matches = bands.filter("is_copy").join(encoded_templates, "template_key")
    exact_matches = exact_matches.selectExpr(
        "*",
        "diagonal AS first_word",
        "diagonal + n_template_words AS end_word",
        "0 AS edits",
    )
    fuzzy_matches = (
        _add_excerpts(bands.filter("NOT is_copy AND head.word <= tail.word"), docs, k)
        .join(encoded_templates, "template_key")
        .withColumns(
            {
                part: F.expr(_encode_words(part, "template_words"))
                for part in ("lead", "core", "trail")
            }
        )
        .selectExpr(
            "*",
            f"{_best_fit_length('right', 'lead', 'left(spelling, head.place)')} AS n_lead",
            f"{_best_fit_length('left', 'trail', f'substring(spelling, tail.place + {k + 1})')} AS n_trail",
        )
        .selectExpr(
            "*",
            "head.word - n_lead AS first_word",
            f"tail.word + {k} + n_trail AS end_word",
            # Explode a single-element array so Spark does not recompute the edit distance for the filter.
            "explode(array(levenshtein(right(lead, n_lead) || core || left(trail, n_trail), spelling))) AS edits",
        )
        .filter("edits <= max_edits")
    )
    spans = exact_matches.union(fuzzy_matches.select(*exact_matches.columns))
    return spans.selectExpr(
        "* EXCEPT (template_words, spelling)",
        "1 - edits / n_template_words AS similarity",
    )


def _add_excerpts(bands: DataFrame, docs: DataFrame, k: int) -> DataFrame:
    """Add each band's document words: ``core`` from head to tail, plus the ``lead`` and ``trail`` a match could cover.

    The bands are materialized first so that, when there are few, Spark broadcasts them instead of shuffling the texts.
    """
    doc_bands = store(
        bands.groupBy(*ROW_KEY).agg(
            *to_aliased_columns(
                bands=f"collect_list(struct(* EXCEPT ({_DOCUMENT_KEY})))"
            )
        )
    )
    texts = (
        docs.select(*row_key(), "text")
        .join(doc_bands, ROW_KEY)
        .select(*ROW_KEY, "bands", _tokenize_text().alias("words"))
    )
    n_lead = "least(head.word, head.place + max_edits)"
    excerpts = texts.selectExpr(*ROW_KEY, "words", "inline(bands)").selectExpr(
        "* EXCEPT (words)",
        f"slice(words, head.word - {n_lead} + 1, {n_lead}) AS lead",
        f"slice(words, head.word + 1, tail.word + {k} - head.word) AS core",
        f"slice(words, tail.word + {k + 1}, n_template_words - tail.place - {k} + max_edits) AS trail",
    )
    return excerpts.distinct()


def _best_fit_length(side: str, text: str, target: str) -> str:
    """Build SQL for the length of the prefix or suffix of ``text`` with the smallest edit distance to ``target``.

    Ties go to the length closest to the target's.
    """
    sort_key = f"struct(levenshtein({side}({text}, n), {target}), abs(n - length({target})), n AS n)"
    return f"array_min(transform(sequence(0, least(length({text}), 2 * length({target}))), n -> {sort_key})).n"


def _select_best_per_span(spans: DataFrame) -> DataFrame:
    """Keep the best match in each group of overlapping fuzzy spans, since related licenses differ by only a few words.

    A span is grouped with an earlier span if its midpoint lies within it.
    """
    position_window = f"PARTITION BY {_DOCUMENT_KEY}, is_exact ORDER BY first_word, end_word, template_key"
    prev_max_end = f"max(end_word) OVER ({position_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    grouped_spans = (
        spans.selectExpr("*", "max_edits = 0 AS is_exact")
        .selectExpr(
            "*",
            f"is_exact OR first_word + end_word > 2 * nvl({prev_max_end}, -1) AS opens",
        )
        .selectExpr("*", f"count_if(opens) OVER ({position_window}) AS contest")
    )
    order_by = [
        "-similarity",
        "-n_template_words",
        "template",
        "template_key",
        "first_word",
    ]
    return first_per_group(grouped_spans, [*ROW_KEY, "is_exact", "contest"], order_by)


def _encode_words(words: str, template_words: str) -> str:
    """Build SQL that encodes each word as one character. Words not in the template all map to the same character."""
    code_point = f"{_FIRST_SYMBOL} + array_position({template_words}, word)"
    return f"decode(unhex(array_join(transform({words}, word -> lpad(hex({code_point}), 8, '0')), '')), 'UTF-32')"
