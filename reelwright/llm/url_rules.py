"""URL filtering with allow and block rules, indexed by sorted arrays of digests.

Spark hashes and sorts the rules into files in the shared directory. Tasks memory-map them, so rule lists of any
size need no broadcast or join and the pages are never shuffled. Each URL's host suffixes are looked up first.
Path prefixes are looked up only for suffixes that have rules, and only at the path lengths of those rules.
Every digest match is verified against the stored string to guard against hash collisions.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.functions.arrays import iter_chunk_slices, flatten, owners
from reelwright.functions.columns import literal, to_aliased_columns
from reelwright.llm.corpus import text_or_empty
from reelwright.llm.kernels import as_bytes, digests
from reelwright.llm.shared_storage import MappedFiles, store
from reelwright.operators.partitioning import group_round_robin
from reelwright.runtime.array_files import resolve_shared_dir, write_arrays

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# An entry is a rule (with an ``allows`` flag), a host (with the byte lengths of its rules' paths), or both.
_ENTRY_SCHEMA = pa.schema(
    {"rule": pa.string(), "allows": pa.bool_(), "path_sizes": pa.list_(pa.int32())}
)
_URL_BATCH_SIZE = 5000


@dataclass(frozen=True)
class RuleIndex:
    """Metadata for stored rules: each shard's file and the distinct host label counts, in descending order."""

    folder: str
    n_shards: int
    files: dict[int, str]
    host_depths: list[int]


def build_rule_index(rules: DataFrame, shard_rules: int = 2_000_000) -> RuleIndex:
    """Build a sharded index of rules (``host``, ``path``, ``action``) for ``classify_urls``.

    Any action other than ``allow`` blocks, as does a rule with conflicting actions. A null path is treated as empty
    and matches every path. Rules are ignored if the host is null, empty or contains a slash, or if a non-empty
    path has no leading slash.
    """
    host = _lower_case(text_or_empty("host")).alias("host")
    path = text_or_empty("path").alias("path")
    valid_rules = rules.select(host, path, "action").filter(
        "host RLIKE '^[^/]+$' AND left(path, 1) IN ('', '/')"
    )
    stack_expr = "stack(2, host || path, action <=> 'allow', NULL, host, NULL, octet_length(path)) AS (rule, allows, size)"
    aggregations = to_aliased_columns(
        allows="bool_and(allows)", path_sizes="collect_set(size)"
    )
    entries = store(
        valid_rules.selectExpr(stack_expr).groupBy("rule").agg(*aggregations)
    )
    depth_expr = "if(size(path_sizes) > 0, size(split(rule, '[.]')), NULL)"
    n_entries, depths = entries.selectExpr(
        "count(*)", f"collect_set({depth_expr})"
    ).first()
    folder = resolve_shared_dir(rules.sparkSession, "url-rules")
    n_shards = n_entries // shard_rules + 1

    def write_shard(shard: pa.Table) -> pa.Table:
        sorted_shard = shard.sort_by("digest")
        arrays = {
            name: sorted_shard[name].combine_chunks()
            for name in ("digest", *_ENTRY_SCHEMA.names)
        }
        return pa.table(
            {"shard": shard["shard"][:1], "name": [write_arrays(folder, **arrays)]}
        )

    hashed = entries.select(
        "*",
        *to_aliased_columns(
            digest="xxhash64(rule)", shard=f"int(pmod(digest, {n_shards}))"
        ),
    )
    files = (
        group_round_robin(hashed, "shard", n_shards)
        .applyInArrow(write_shard, "shard int, name string")
        .collect()
    )
    return RuleIndex(folder, n_shards, dict(files), sorted(depths, reverse=True))


def classify_urls(
    pages: DataFrame, index: RuleIndex, default: str = "allow"
) -> DataFrame:
    """Return each row's ``page_id``, the ``host`` and ``path`` of its ``url``, the matched ``rule`` and the ``verdict``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with A-Z lowercased, and the path from there
    to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. A rule matches its host and all
    subdomains when its path is a prefix of the URL's path. The longest rule takes precedence, with ties broken by
    the longer host. If no rule matches, ``rule`` is null and the verdict is ``default``. Duplicate rows are
    preserved, and empty input returns no rows.
    """
    pages_with_rule = pages.select("page_id", *_host_and_path()).withColumn(
        "best", _best_rule_column(index)
    )
    return pages_with_rule.select(
        "page_id",
        "host",
        "path",
        "best.rule",
        _verdict_column(default).alias("verdict"),
    )


def drop_blocked(
    pages: DataFrame, index: RuleIndex, default: str = "allow"
) -> DataFrame:
    """Return the rows that ``classify_urls`` allows, preserving all columns."""
    pages_with_rule = pages.select(
        F.struct("*").alias("row"), *_host_and_path()
    ).withColumn("best", _best_rule_column(index))
    return pages_with_rule.filter(_verdict_column(default) == "allow").select("row.*")


def match_rules(
    index: RuleIndex, files: MappedFiles, suffixes: pa.Array, paths: pa.Array
) -> pa.Array:
    """Return each URL's best ``rule`` and ``allows`` flag, given its path and host suffixes (longest first)."""
    hosts, host_offsets = flatten(suffixes)
    hosts, paths, host_to_url = as_bytes(hosts), as_bytes(paths), owners(host_offsets)
    matched_hosts, host_entries = _look_up(index, files, hosts)
    path_sizes, size_offsets = flatten(host_entries["path_sizes"])
    path_sizes = np.asarray(path_sizes)
    host_indices = matched_hosts[owners(size_offsets)]
    within_path = (
        path_sizes <= np.fromiter(map(len, paths), np.int64)[host_to_url[host_indices]]
    )
    path_sizes = path_sizes[within_path]
    host_indices = host_indices[within_path]

    candidates = zip(
        host_indices.tolist(), host_to_url[host_indices].tolist(), path_sizes.tolist()
    )
    matches, rules = _look_up(
        index,
        files,
        [hosts[host] + paths[url][:size] for host, url, size in candidates],
    )
    priority_order = np.lexsort(
        (host_indices[matches], -np.asarray(pc.utf8_length(rules["rule"])))
    )
    url_indices, first_indices = np.unique(
        host_to_url[host_indices[matches[priority_order]]], return_index=True
    )
    best_indices = np.full(len(paths), -1)
    best_indices[url_indices] = priority_order[first_indices]
    return (
        rules.select(["rule", "allows"])
        .take(pa.array(best_indices, mask=best_indices < 0))
        .to_struct_array()
        .combine_chunks()
    )


def find_strings(
    keys: np.ndarray, strings: pa.Array, probe_keys: np.ndarray, probes: pa.Array
) -> np.ndarray:
    """Return each probe's index in ``strings``, or -1. ``keys`` are the strings' sorted digests, which may collide."""
    match_positions = np.full(len(probes), -1)
    positions = keys.searchsorted(probe_keys)
    pending = np.arange(len(probes))
    while len(pending := pending[positions[pending] < len(keys)]):
        pending = pending[keys[positions[pending]] == probe_keys[pending]]
        is_match = np.asarray(
            pc.equal(strings.take(positions[pending]), probes.take(pending))
        )
        match_positions[pending[is_match]] = positions[pending[is_match]]
        pending = pending[~is_match]
        positions[pending] += 1
    return match_positions


def _host_and_path() -> list[Column]:
    host, path = (
        F.regexp_extract(text_or_empty("url"), _URL_PATTERN, group) for group in (1, 2)
    )
    return [_lower_case(host).alias("host"), path.alias("path")]


def _lower_case(text: Column) -> Column:
    return F.translate(text, _UPPER_CASE, _UPPER_CASE.lower())


def _verdict_column(default: str) -> Column:
    return (
        F.when(F.col("best.allows"), "allow")
        .when(~F.col("best.allows"), "block")
        .otherwise(default)
    )


def _best_rule_column(index: RuleIndex) -> Column:
    @F.arrow_udf("rule string, allows boolean")
    def find_best_rule(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        files = MappedFiles(index.folder)
        for suffixes, paths in batches:
            chunks = iter_chunk_slices(len(paths), _URL_BATCH_SIZE)
            yield pa.concat_arrays(
                [
                    match_rules(index, files, suffixes[chunk], paths[chunk])
                    for chunk in chunks
                ]
            )

    depths_expr = f"CAST({literal(index.host_depths)} AS array<int>)"
    return find_best_rule(
        F.expr(
            f"array_distinct(transform({depths_expr}, n -> substring_index(host, '.', -n)))"
        ),
        "path",
    )


def _look_up(
    index: RuleIndex, files: MappedFiles, probes: list[bytes]
) -> tuple[np.ndarray, pa.Table]:
    """Return the indices of the probes found in the rule index, and their entries."""
    keys = digests(probes).view(np.int64)
    strings = pa.array(probes, pa.binary())
    shards = keys % index.n_shards
    matched_indices = [np.empty(0, np.int64)]
    entries = [_ENTRY_SCHEMA.empty_table()]
    for shard in index.files.keys() & np.unique(shards).tolist():
        probe_indices, shard_arrays = (
            np.flatnonzero(shards == shard),
            files[index.files[shard]],
        )
        positions = find_strings(
            np.asarray(shard_arrays["digest"]),
            shard_arrays["rule"],
            keys[probe_indices],
            strings.take(probe_indices),
        )
        matched_indices.append(probe_indices[positions >= 0])
        entries.append(
            pa.table(
                [
                    shard_arrays[name].take(positions[positions >= 0])
                    for name in _ENTRY_SCHEMA.names
                ],
                schema=_ENTRY_SCHEMA,
            )
        )
    return np.concatenate(matched_indices), pa.concat_tables(entries)
