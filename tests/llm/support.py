"""Small test corpora and helpers. All texts are synthetic."""

import random
import re
from collections import Counter
from collections.abc import Callable, Hashable, Iterable, Sequence
from itertools import combinations

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

Rows = list[tuple[int | None, str | None]]
# Names that the operators use for their output and intermediate columns.
CLASHING_NAMES = (
    "row _id _digest size kept fingerprint component component_id start bytes line lines matches measures "
    "position taken target shard spans path score n_tokens ids name words"
).split()


def random_text(seed: int, n_words: int) -> str:
    """Generate a text of random words, which repeat only by chance."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstuvé", k=rng.randint(2, 9)))
        for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return the text after `n_edits` random word substitutions."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = random_text(rng.random(), 1)
    return " ".join(words)


def edge_case_rows() -> Rows:
    """Return rows with nulls, blanks, unusual characters, extreme ids, duplicate ids and rows, and one long text."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c\n"),
        (9004, "x"),
        (
            9005,
            "Ünï\u00a0CODE \u2003 İ 😀 漢字\x00 <|endoftext|> it's  A\u0085 \n\n b \x1c c",
        ),
        (None, None),
        (None, random_text(9006, 70)),
        (None, random_text(9007, 70)),
        (9008, random_text(9008, 70)),
        (9008, random_text(9008, 70)),
        (9008, random_text(9009, 70)),
        (-(2**63), random_text(9010, 60)),
        (2**63 - 1, random_text(9011, 60)),
        (9012, "\n".join(random_text(seed, 100) for seed in range(20_000, 21_700))),
    ]


def documents(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Build a multi-partition DataFrame from the rows, with extra columns to expose name collisions."""
    return (
        make_df(spark, schema, rows)
        .repartition(3)
        .withColumns({name: F.lit("mine") for name in CLASHING_NAMES})
    )


def read_parquet_rows(
    data_dir: str, table: str = "documents", columns: Sequence[str] = ("doc_id", "text")
) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def row_counts(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each distinct row."""
    return Counter(zip(*df.select(*columns or "*").toArrow().to_pydict().values()))


def split_words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").encode().lower().decode() if lower else text or "",
    )


def brute_force_components(
    nodes: Iterable[Hashable], has_edge: Callable[[Hashable, Hashable], bool]
) -> dict[Hashable, set]:
    """Map each node to its connected component by checking all pairs."""
    components = {node: {node} for node in nodes}
    for left, right in combinations(components, 2):
        if components[left] is not components[right] and has_edge(left, right):
            components[left] |= components[right]
            components.update(dict.fromkeys(components[right], components[left]))
    return components
