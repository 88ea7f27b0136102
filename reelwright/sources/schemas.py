"""Declared schemas of the input tables."""

from collections.abc import Iterable, Mapping

from reelwright.errors import MissingColumnsError

SCHEMAS = {
    "ratings": {
        "line_no": "bigint",
        "user_id": "bigint",
        "movie_id": "bigint",
        "rating": "double",
        "ts_epoch": "bigint",
    },
    "movies": {"movie_id": "bigint", "title": "string", "genres": "string"},
    "movie_tags": {
        "user_id": "bigint",
        "movie_id": "bigint",
        "tag_text": "string",
        "ts_epoch": "bigint",
    },
    "search_hits": {
        "movie_id": "bigint",
        "hit_no": "int",
        "meta_id": "bigint",
        "hit_title": "string",
    },
    "movie_details": {
        "meta_id": "bigint",
        "fetched_at": "timestamp",
        "http_status": "int",
        "payload": "string",
    },
    "enrich_progress": {"movie_id": "bigint", "saved_at": "timestamp"},
    "signups": {"user_id": "bigint", "preferred_genres": "array<string>"},
    "new_movies": {
        "movie_id": "bigint",
        "title": "string",
        "overview": "string",
        "genre_names": "array<string>",
        "cast_names": "array<string>",
        "directors": "array<string>",
        "release_year": "int",
        "vote_average": "double",
        "runtime": "int",
        "keywords_text": "string",
    },
    "model_scores": {
        "user_id": "bigint",
        "model_name": "string",
        "movie_id": "bigint",
        "score": "double",
        "estimate": "double",
    },
    "sessions": {"session_id": "bigint", "place": "int", "movie_id": "bigint"},
    "genre_aliases": {"spelling": "string", "genre": "string"},
    "lexicon": {"word": "string", "lemma": "string", "is_stop": "boolean"},
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string for Spark's readers."""
    return ", ".join(
        f"`{name.replace('`', '``')}` {data_type}"
        for name, data_type in columns.items()
    )


def require_columns(path: str, actual: Iterable[str], required: Iterable[str]) -> None:
    """Raise ``MissingColumnsError`` if the data at ``path`` is missing any required column."""
    missing = sorted(set(required) - set(actual))
    if missing:
        raise MissingColumnsError(
            f"{path} lacks the required columns: {', '.join(missing)}"
        )
