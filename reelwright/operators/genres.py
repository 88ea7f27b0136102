"""Genre name normalisation and the parent genre taxonomy."""

from pyspark.sql import DataFrame

from reelwright.functions.columns import lookup, to_aliased_columns, collect_sorted_list
from reelwright.functions.text import strip
from reelwright.operators.cleaning import NO_GENRES

UNKNOWN_GENRE = "Unknown"
GENRE_COLUMNS = ("genres_list", "genres_normalized")

# Standard genre names, matched case-insensitively.
STANDARD_GENRES = (
    "Action",
    "Adventure",
    "Animation",
    "Children's",
    "Comedy",
    "Crime",
    "Documentary",
    "Drama",
    "Family",
    "Fantasy",
    "Film-Noir",
    "Horror",
    "IMAX",
    "Musical",
    "Mystery",
    "Romance",
    "Thriller",
    "War",
    "Western",
)

# Maps lowercase alternative spellings to standard genre names.
SYNONYMS = {
    "sci-fi": "Science Fiction",
    "sci fi": "Science Fiction",
    "scifi": "Science Fiction",
    "suspense": "Thriller",
    "romantic": "Romance",
    "animated": "Animation",
    "music": "Musical",
    "children": "Children's",
    "kids": "Children's",
    "noir": "Film-Noir",
    NO_GENRES: UNKNOWN_GENRE,
}

# Maps each parent genre to its child genres.
TAXONOMY = {
    "Action & Adventure": ("Action", "Adventure", "War"),
    "Comedy & Family": ("Comedy", "Family", "Children's"),
    "Drama & Romance": ("Drama", "Romance"),
    "Horror & Thriller": ("Horror", "Thriller", "Mystery"),
    "Science Fiction & Fantasy": ("Science Fiction", "Fantasy"),
    "Documentary & Biography": ("Documentary",),
    "Animation": ("Animation",),
    "Musical & Arts": ("Musical",),
    "Crime & Noir": ("Crime", "Film-Noir"),
    "Western": ("Western",),
    "Other": (UNKNOWN_GENRE, "IMAX"),
}


def normalize_genres(movies: DataFrame, aliases: DataFrame) -> DataFrame:
    """Map each cleaned movie's genres to standard names and deduplicate them, preserving order.

    Custom ``aliases`` (spelling, genre) override the defaults. Unrecognised names keep their original spelling.
    """
    defaults = {name.lower(): name for name in STANDARD_GENRES} | SYNONYMS
    exploded = movies.selectExpr(
        "movie_id", "posexplode(split(genres, '[|]')) AS (place, part)"
    ).selectExpr(
        "movie_id",
        "place",
        f"{strip('part')} AS written",
        f"lower({strip('part')}) AS spelling",
    )
    mapped = exploded.join(aliases, "spelling", "left").selectExpr(
        "movie_id",
        "place",
        f"coalesce(genre, {lookup(defaults, 'spelling')}, written) AS genre",
    )
    return (
        mapped.groupBy("movie_id")
        .agg(
            *to_aliased_columns(
                genres_list=f"array_distinct({collect_sorted_list('genre', 'place')})"
            )
        )
        .selectExpr("*", "array_join(genres_list, '|') AS genres_normalized")
    )


def genre_links(genres: DataFrame) -> DataFrame:
    """Return one row per movie and normalised genre."""
    return genres.selectExpr("movie_id", "explode(genres_list) AS genre")


def parent_links(genres: DataFrame) -> DataFrame:
    """Return one row per movie and parent genre. Genres outside the taxonomy are dropped."""
    genre_to_parent = {
        genre: parent for parent, children in TAXONOMY.items() for genre in children
    }
    parents = f"array_compact(transform(genres_list, genre -> {lookup(genre_to_parent, 'genre')}))"
    return genres.selectExpr(
        "movie_id", f"explode(array_distinct({parents})) AS parent_genre"
    )
