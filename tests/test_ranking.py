import math
import random
from statistics import median

import pytest

from reelwright.operators.ranking import (
    among_first,
    exact_medians,
    number_rows,
    rank_in_groups,
    top_overall,
    top_per_group,
)
from reelwright.runtime.scratch import materialize
from tests.support import make_df, rows_of

RNG = random.Random(5)
# Group 0 holds half of the rows, and a third of all values tie.
ROWS = [
    (
        key,
        RNG.choice([0, RNG.randrange(30)]),
        RNG.choice([7, *RNG.sample(range(99), 2)]),
    )
    for key in range(3000)
]
SORTED_ROWS = sorted(ROWS, key=lambda row: (-row[2], row[0]))
ORDER = ["-value", "key"]


@pytest.fixture
def table(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    return materialize(
        make_df(spark, "key bigint, team int, value int", ROWS).repartition(5)
    )


def ranks_within_teams() -> list[tuple]:
    keys_by_team = [
        [key for key, team, _ in SORTED_ROWS if team == team_id]
        for team_id in range(30)
    ]
    return sorted(
        (key, rank, len(keys))
        for keys in keys_by_team
        for rank, key in enumerate(keys, 1)
    )


def test_rows_are_numbered_across_partitions(table):
    numbered = number_rows(table, ORDER, "number", start=10)
    assert rows_of(numbered, "number", "key") == [
        (number, row[0]) for number, row in enumerate(SORTED_ROWS, 10)
    ]
    assert len(numbered.inputFiles()) > 1


def test_rank_in_groups_handles_groups_spanning_partitions(table):
    ranked = rank_in_groups(table, ["team"], ORDER, "rank", size="1")
    assert rows_of(ranked, "key", "rank", "size") == ranks_within_teams()


@pytest.mark.parametrize("n", [3, 1200])
def test_top_rows_per_group(table, n):
    expected = [(key, rank) for key, rank, _ in ranks_within_teams() if rank <= n]
    assert rows_of(top_per_group(table, ["team"], ORDER, n), "key", "rank") == expected


def test_top_rows_overall(table):
    assert rows_of(top_overall(table, ORDER, 2), "rank", "key") == [
        (1, SORTED_ROWS[0][0]),
        (2, SORTED_ROWS[1][0]),
    ]


@pytest.mark.parametrize("count", [0, 1, 1234, 2500, 2999, 3000])
def test_top_n_cutoff_is_exact_with_ties(table, count):
    top_rows = table.filter(
        among_first(table, ORDER, count, len(ROWS), sample_rows=100)
    )
    assert rows_of(top_rows) == sorted(SORTED_ROWS[:count])


def test_number_rows_handles_empty_input(table):
    assert number_rows(table.filter("key < 0"), ORDER, "number").count() == 0


@pytest.mark.parametrize("n_rows", [1, 2, 7, 10_000, 60_002, 300_000])
def test_medians_are_exact(spark, n_rows):
    df = spark.range(n_rows).selectExpr(
        "sqrt(id) AS root", "if(id < 4, id, NULL) AS few", "int(NULL) AS none"
    )
    expected = (
        median(map(math.sqrt, range(n_rows))),
        median(range(min(n_rows, 4))),
        None,
    )
    assert rows_of(exact_medians(df, a="root", b="few", c="none")) == [expected]
