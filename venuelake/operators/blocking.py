"""Find matches among rows that share a blocking key, without an all-pairs comparison."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    struct,
    xxhash64,
)

from venuelake.operators.graph import find_component_roots
from venuelake.operators.relational import lookup_join
from venuelake.sources.workspace import materialize, release

# Approximate number of candidates per member in the first pass, and its growth factor for each later pass.
_FIRST_PASS_SIZE = 8
_GROWTH_FACTOR = 8


def find_matching_pairs(
    memberships: DataFrame, matcher: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return at least one matching pair for every member that has a match in any of its blocks.

    ``memberships`` has distinct ``(block, id)`` rows. Optional flags restrict a membership to one side of the
    comparison: probes (``seeks``) are compared only with candidates (``hosts``). ``matcher`` takes
    ``(left_id, right_id)`` pairs and returns those that match, optionally with extra columns.

    Each member is first compared with a small sample of its block. Only unmatched members move on to larger
    samples, until the block is exhausted. A large block of near-duplicates therefore costs only a few
    comparisons per member, and no member with a match is missed.
    """
    members = _assign_search_order(memberships)
    unmatched = members.filter(col("seeks"))
    start = 0
    stop = _FIRST_PASS_SIZE
    matches = []
    while True:
        candidates = members.filter(col("hosts") & col("turn").between(start, stop - 1))
        matches.append(
            materialize(
                matcher(
                    _generate_candidate_pairs(
                        unmatched, candidates, apart_in="id"
                    ).distinct()
                )
            )
        )
        matched_ids = (
            matches[-1]
            .select(explode(array("left_id", "right_id")).alias("id"))
            .distinct()
        )
        unmatched = unmatched.filter(col("size") > stop).join(
            matched_ids, "id", "left_anti"
        )
        if unmatched.isEmpty():
            return reduce(DataFrame.unionByName, matches)
        start, stop = stop, stop * _GROWTH_FACTOR


def find_connected_components(
    memberships: DataFrame, matcher: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return ``(id, root)`` for the connected components formed by all matching pairs.

    Takes the same arguments as :func:`find_matching_pairs` and expands the search in the same way, as long as
    a block contains multiple components. After the first pass, only members of different components are
    compared, and a block's largest component is never joined with itself.
    """
    members = _assign_search_order(memberships)
    is_probe, stop = col("seeks"), _FIRST_PASS_SIZE
    first_candidates = members.filter(col("hosts") & (col("turn") < stop))
    roots = find_component_roots(
        matcher(
            _generate_candidate_pairs(
                members.filter(is_probe), first_candidates, apart_in="id"
            ).distinct()
        )
    )
    while True:
        start, stop = stop, stop * _GROWTH_FACTOR
        with_roots = members.filter(col("size") > start).join(roots, "id", "left")
        with_roots = with_roots.withColumn("root", coalesce("root", "id"))
        multi_component_blocks = (
            with_roots.groupBy("block", "root")
            .count()
            .groupBy("block")
            .agg(
                max_by("root", struct("count", "root")).alias("main_root"),
                count("*").alias("components"),
            )
            .filter(col("components") > 1)
        )
        pending = materialize(
            lookup_join(with_roots, multi_component_blocks, "block", "inner")
        )
        if pending.isEmpty():
            release(members, pending)
            return roots
        in_minor_component = col("root") != col("main_root")
        candidates = pending.filter(col("hosts") & col("turn").between(start, stop - 1))
        minor_to_any = _generate_candidate_pairs(
            pending.filter(is_probe & in_minor_component), candidates, apart_in="root"
        )
        main_to_minor = _generate_candidate_pairs(
            pending.filter(is_probe & ~in_minor_component),
            candidates.filter(in_minor_component),
            apart_in="root",
        )
        previous = roots
        roots = find_component_roots(
            roots.union(matcher(minor_to_any.union(main_to_minor).distinct()))
        )
        release(previous, pending)


def _generate_candidate_pairs(
    probes: DataFrame, candidates: DataFrame, apart_in: str
) -> DataFrame:
    """Return ``(left_id, right_id)`` for each probe and candidate in the same block that differ in column ``apart_in``."""
    candidates = candidates.select(
        "block", col("id").alias("host"), col(apart_in).alias("host_side")
    )
    pairs = lookup_join(probes, candidates, "block", "inner").filter(
        col(apart_in) != col("host_side")
    )
    return pairs.select(
        least("id", "host").alias("left_id"), greatest("id", "host").alias("right_id")
    )


def _assign_search_order(memberships: DataFrame) -> DataFrame:
    """Drop duplicate blocks and blocks with no possible pairs, and assign a search order to the remaining members.

    Adds ``size``, the block's candidate count, and ``turn``, a hash-based position in ``[0, size)``.
    """
    default_roles = {
        role: lit(True)
        for role in ("seeks", "hosts")
        if role not in memberships.columns
    }
    memberships = memberships.withColumns(default_roles)
    fingerprint = array(
        *(bit_xor(xxhash64(lit(seed), "id", "seeks", "hosts")) for seed in range(2))
    )
    blocks = memberships.groupBy("block").agg(
        count_if("hosts").alias("size"),
        ((count("*") > 1) & bool_or("seeks") & bool_or("hosts")).alias("has_pairs"),
        fingerprint.alias("fingerprint"),
    )
    # Near-duplicates share most of their blocks, so keep only one block per distinct set of members.
    distinct_blocks = (
        blocks.filter(col("has_pairs"))
        .groupBy("size", "fingerprint")
        .agg(F.min("block").alias("block"))
    )
    members = lookup_join(
        memberships,
        materialize(distinct_blocks.select("block", "size")),
        "block",
        "inner",
    )
    return materialize(
        members.withColumn("turn", pmod(xxhash64("block", "id"), "size"))
    )
