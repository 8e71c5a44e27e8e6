"""Merkle manifest audits that do not require access to the corpus.

Rows with inclusion proofs can be verified against the published root alone. Two manifests can be
diffed to find the documents that changed, without reading any text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopcast.functions.expressions import to_columns, string_literal
from hoopcast.llm.merkle import DEFAULT_HASH_FIELDS, leaf_hash
from hoopcast.operators.skew import Lookup, join_lookups

_HEX_DIGITS = 64


def verify_proofs(
    rows: DataFrame,
    root: str,
    fields: Sequence[str] = DEFAULT_HASH_FIELDS,
    proof: str = "proof",
) -> DataFrame:
    """Verify each row's inclusion proof against ``root``.

    Returns ``doc_id``, the recomputed root as ``folded_root``, and a ``verified`` flag. The
    ``proof`` column must hold the proof that ``verify_documents`` produced for the row. No manifest
    is needed or trusted, and there is no shuffle.

    A null or corrupt proof fails verification. Null fields, null ids and long texts are hashed as in
    the manifest, and duplicate rows are each reported. Other columns are ignored, and empty input
    produces an empty result.
    """
    child_hashes = f"overlay(step.siblings PLACING below FROM {_HEX_DIGITS} * step.place + 1 FOR 0)"
    in_bounds = f"step.place BETWEEN 0 AND length(step.siblings) DIV {_HEX_DIGITS}"
    computed_root = f"reduce(proof, leaf, (below, step) -> if({in_bounds}, sha2({child_hashes}, 256), NULL))"
    return (
        rows.select(
            F.col("doc_id").cast("bigint"), F.lower(F.hex(leaf_hash(fields))), proof
        )
        .toDF("doc_id", "leaf", "proof")
        .selectExpr("doc_id", f"{computed_root} AS folded_root")
        .selectExpr("*", f"folded_root <=> {string_literal(root.lower())} AS verified")
    )


def diff_manifests(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return each ``doc_id`` that differs between two manifests, with ``n_added`` and ``n_removed``.

    Both manifests must hash the same fields, including the id. A modified row counts as one addition
    and one removal.

    A hash's ``surplus`` is its count in the new tree minus its count in the old one. Starting at the
    roots, each node propagates its surplus to its children. Identical subtrees cancel out regardless
    of position and are never expanded. A modified row therefore expands one sibling group per level,
    while an added or removed row shifts, and so expands, all later groups of the same source.

    Duplicate rows are counted once per occurrence, null ids are grouped together, and a manifest
    with no nodes represents an empty table.
    """
    nodes = old.selectExpr("*", "-1L AS surplus").unionByName(
        new.selectExpr("*", "1L AS surplus")
    )
    roots = nodes.where("parent IS NULL")
    deltas = _netted(roots)
    children = f"regexp_extract_all(hex(children), '.{{{_HEX_DIGITS}}}', 0)"
    child_deltas = (
        f"transform({children}, child -> struct(unhex(child) AS hash, surplus))"
    )
    propagate_expr = (
        f"inline(array_append({child_deltas}, struct(hash, -surplus AS surplus)))"
    )
    for height in range(roots.agg(F.max("height")).first()[0] or 0, 0, -1):
        changed_nodes = _select_differing_nodes(nodes, deltas, height, "children")
        deltas = _netted(deltas.table.union(changed_nodes.selectExpr(propagate_expr)))
    totals = to_columns(
        "sum(greatest(surplus, 0)) AS n_added", "sum(greatest(-surplus, 0)) n_removed"
    )
    return (
        _select_differing_nodes(nodes, deltas, 0, "doc_id")
        .groupBy("doc_id")
        .agg(*totals)
    )


def _netted(hashes: DataFrame) -> Lookup:
    totals = hashes.groupBy("hash").agg(*to_columns("sum(surplus) AS surplus"))
    return Lookup.of(totals.where("surplus != 0"), "hash")


def _select_differing_nodes(
    nodes: DataFrame, deltas: Lookup, height: int, column: str
) -> DataFrame:
    """Return the differing hashes at ``height``, deduplicated, with their surplus and ``column``."""
    level_nodes = nodes.where(f"height = {height}").select("hash", "node", column)
    return join_lookups(level_nodes, deltas, how="inner").drop("node").distinct()
