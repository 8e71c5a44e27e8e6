"""Merkle manifest of a corpus: a root hash over all rows and an inclusion proof for each row.

Every row is a leaf. The leaves of each source are sorted by id and hashed in sibling groups, level
by level, up to the source's subroot. The subroots are sorted by source and hashed the same way up
to the root. All hashes are SHA-256, and a group is hashed as its members' concatenated lowercase
hex digests.

The manifest is a table of nodes with parent pointers. Rows are verified by a recursive query that
follows those pointers from every leaf to the root. At each level it appends the sibling hashes to
the leaf's proof and combines them with the row's current hash to recompute the root.

No task collects an entire source, however large: leaves are numbered by a distributed sort, and
upper-level nodes are replicated once per slice of their descendant leaves to avoid join skew.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopcast.functions.expressions import to_columns
from hoopcast.llm.tables import (
    coalesce_by_row_count,
    checkpoint_rows,
    checkpoint_and_count,
    with_position,
)
from hoopcast.operators.skew import Lookup, join_lookups, counted_hot_keys, salted_join
from hoopcast.runtime import shuffle_partitions

DEFAULT_HASH_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FAN_OUT = 16

_HASH_BYTES = 32
_MIN_SLICE_LEAVES = 256
_SLICES_PER_TASK = 8
_NODE_COLUMNS = (
    "node",
    "hash",
    "height",
    "children",
    "first_leaf",
    "last_leaf",
    "doc_id",
)


def leaf_hash(fields: Sequence[str] = DEFAULT_HASH_FIELDS) -> Column:
    """Hash a row's fields, encoding each as ``<UTF-8 byte length>:<text>``, or ``-`` if null."""
    values = (F.col(name).cast("string") for name in fields)
    encoded = (
        F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
        for value in values
    )
    return F.unhex(
        F.sha2(F.concat(*(F.coalesce(field, F.lit("-")) for field in encoded)), 256)
    )


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str] = DEFAULT_HASH_FIELDS,
    source: str = "source",
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Build the corpus's Merkle tree as a table of nodes, to be stored alongside the corpus.

    Each ``node`` has a ``hash``, a ``height``, a ``parent``, a zero-based ``place`` among its
    siblings, the concatenated hashes of its ``children``, the positions of its ``first_leaf`` and
    ``last_leaf``, and an ``is_subroot`` flag. Leaves have height 0 and a ``doc_id``, and the root
    has no parent. The last group of a level is hashed even if it has only one member, but a level
    with a single node is the root of its tree.

    Every row becomes a leaf, including rows with a null id. Null ids and the null source sort
    first, and sources are sorted bytewise. Null and empty fields hash differently, and long texts
    are hashed in full. Rows with the same id are sorted by hash, and duplicate rows each get a
    leaf. Other columns are ignored, and empty input produces no nodes.
    """
    if fan_out < 2:
        raise ValueError("a run must be allowed at least two nodes")
    # Map a null source to the empty string so that it matches in joins and sorts first.
    source_key = F.coalesce(
        F.concat(F.lit("="), F.col(source).cast("string")), F.lit("")
    )
    hashed, n_leaves = checkpoint_and_count(
        _hash_documents(docs, fields, source_key.alias("source"))
    )
    ordered = with_position(hashed, ["source", "doc_id", "hash"], n_leaves)
    source_ranges = ordered.groupBy("source").agg(
        *to_columns("min(position) AS tree", "count(*) AS width")
    )
    source_lookup = Lookup.of(coalesce_by_row_count(source_ranges, n_leaves), "source")
    find_hot_sources = partial(
        counted_hot_keys, source_lookup.table, ["source"], n_leaves, "width"
    )
    leaves = join_lookups(ordered, source_lookup, find_hot=find_hot_sources).selectExpr(
        *(
            "tree",
            "width",
            "position - tree AS index",
            "concat_ws('/', tree, 0, index) AS node",
        ),
        *("hash", "0 AS height", "binary(NULL) AS children"),
        *("position AS first_leaf", "position AS last_leaf", "doc_id"),
    )
    lower_levels, subroots = _build_tree_levels(leaves, fan_out)

    subroots, n_sources = checkpoint_and_count(
        coalesce_by_row_count(subroots.select(*_NODE_COLUMNS), n_leaves)
    )
    top_tree = with_position(subroots, ["first_leaf"], n_sources).selectExpr(
        "-1L AS tree",
        f"{n_sources}L AS width",
        "position AS index",
        *_NODE_COLUMNS,
        "true AS is_subroot",
    )
    upper_levels, root = _build_tree_levels(top_tree, fan_out)
    root = root.selectExpr("*", "string(NULL) AS parent", "int(NULL) AS place")
    return _union_all([*lower_levels, *upper_levels, root]).selectExpr(
        *_NODE_COLUMNS, "parent", "place", "coalesce(is_subroot, false) AS is_subroot"
    )


def get_root_hash(manifest: DataFrame) -> str | None:
    """Return the hex root hash to publish for a corpus, or None if the corpus is empty."""
    root = manifest.where("parent IS NULL").select("hash").first()
    return root.hash.hex() if root else None


def verify_documents(
    manifest: DataFrame, docs: DataFrame, fields: Sequence[str] = DEFAULT_HASH_FIELDS
) -> DataFrame:
    """Return one row per manifest leaf, indicating whether its document is unchanged in ``docs``.

    ``leaf``, ``subroot``, ``root`` and ``proof`` come from the manifest and are hex-encoded. For
    each level from the leaf upwards, the proof lists the node's ``place`` in its group and the
    concatenated hashes of its ``siblings``. ``folded_root`` is the root recomputed from the row in
    ``docs`` and that proof, and ``verified`` is true if it equals ``root``. A modified row
    therefore does not cause other rows to fail.

    Each leaf is checked against a row with the same hash if one exists. Otherwise it is checked
    against an unmatched row with the same id, taking the lowest hash if there are several; if there
    is none, ``folded_root`` is null. Duplicate rows therefore pass or fail together, and null ids
    match each other. Rows added under new ids are not reported; use ``audits.diff_manifests`` to
    find them. Null fields, long texts and other columns are handled as in ``build_manifest``. An
    empty manifest produces no rows.
    """
    n_leaves = manifest.agg(F.expr("coalesce(max(last_leaf) + 1, 0)")).first()[0]
    leaves = _with_actual_hash(
        manifest.where("height = 0"), _hash_documents(docs, fields), n_leaves
    )
    # Sibling leaves share the same proof from their parent upwards, so traverse them as one row.
    leaf_groups = leaves.groupBy(
        "parent", *to_columns("if(is_subroot, hash, NULL) AS subroot")
    ).agg(
        *to_columns(
            "min(first_leaf) AS first_leaf",
            "sort_array(collect_list(struct(place, doc_id, presented AS folded))) AS leaves",
        )
    )
    first_proof_step = f"struct(leaf.place, {_to_hex(_remove_hash_at('first_run', 'leaf.place'))} AS siblings)"
    expected_hash = f"substring(first_run, {_hash_offset('leaf.place')}, {_HASH_BYTES})"
    return (
        _traverse_to_root(leaf_groups, manifest, n_leaves)
        .selectExpr(
            *(
                "leaves",
                "first_run",
                f"{_to_hex('subroot')} AS subroot",
                f"{_to_hex('reached')} AS root",
            ),
            f"transform(path, s -> struct(s.place, {_to_hex('s.siblings')} AS siblings)) AS path",
        )
        .selectExpr("* EXCEPT (leaves)", "explode(leaves) AS leaf")
        .selectExpr(
            "leaf.doc_id",
            f"coalesce({_to_hex(expected_hash)}, root) AS leaf",
            "subroot",
            "root",
            f"if(first_run IS NULL, path, array_prepend(path, {first_proof_step})) AS proof",
            f"{_to_hex('leaf.folded')} AS folded_root",
        )
        .selectExpr("*", "folded_root <=> root AS verified")
    )


def _hash_documents(
    docs: DataFrame, fields: Sequence[str], *extra_columns: Column
) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("bigint"), leaf_hash(fields).alias("hash"), *extra_columns
    )


def _build_tree_levels(
    level: DataFrame, fan_out: int
) -> tuple[list[DataFrame], DataFrame]:
    """Build all trees bottom-up from ``level``; return the non-root nodes by level and the roots.

    Each node has a zero-based ``index`` within its level of its ``tree``, and that level's
    ``width``.
    """
    child_levels, roots = [], []
    sorted_hashes = "sort_array(collect_list(struct(place, hash))).hash"
    while True:
        nodes, n_children = checkpoint_and_count(level, "width > 1")
        roots.append(nodes.where("width = 1"))
        if not n_children:
            return child_levels, _union_all(roots)
        parent_expr = (
            f"concat_ws('/', tree, {len(roots)}, index DIV {fan_out}) AS parent"
        )
        children = nodes.where("width > 1").selectExpr(
            "*", parent_expr, f"int(index % {fan_out}) place"
        )
        child_levels.append(children)
        parents = children.groupBy(*to_columns("tree", "parent AS node")).agg(
            *to_columns(
                f"(min(width) - 1) DIV {fan_out} + 1 AS width",
                f"min(index) DIV {fan_out} AS index",
                "max(height) + 1 AS height",
                f"reduce({sorted_hashes}, X'', (run, hash) -> concat(run, hash)) AS children",
                "min(first_leaf) AS first_leaf",
                "max(last_leaf) AS last_leaf",
            )
        )
        level = coalesce_by_row_count(parents, n_children).selectExpr(
            "*", f"{_hash_children('children')} AS hash"
        )


def _with_actual_hash(
    leaves: DataFrame, doc_hashes: DataFrame, n_leaves: int
) -> DataFrame:
    """Add each leaf's current document hash as ``presented``. Only the mismatches are joined."""
    all_hashes = _union_all(
        df.selectExpr(
            "coalesce(string(doc_id), '') AS id", "hash", f"{in_manifest} AS listed"
        )
        for df, in_manifest in ((leaves, True), (doc_hashes, False))
    )
    aggregations = to_columns("count_if(listed) AS count", "any(NOT listed) AS present")
    unmatched = (
        all_hashes.groupBy("id", "hash")
        .agg(*aggregations)
        .where("count = 0 OR NOT present")
    )
    unmatched = checkpoint_rows(
        coalesce_by_row_count(unmatched, n_leaves + doc_hashes.count())
    )
    missing = unmatched.where("NOT present")
    unexpected = (
        unmatched.where("present").groupBy("id").agg(F.min("hash").alias("substitute"))
    )
    hot_ids = counted_hot_keys(missing.groupBy("id").count(), ["id"], n_leaves)
    substitutes = salted_join(missing, unexpected, ["id"], hot=hot_ids).drop(
        "id", "count"
    )
    projected_leaves = leaves.select(
        "first_leaf", "doc_id", "hash", "parent", "place", "is_subroot"
    )
    hot_hashes = counted_hot_keys(missing, ["hash"], n_leaves)
    joined = salted_join(projected_leaves, substitutes, ["hash"], hot=hot_hashes)
    return joined.selectExpr("*", "if(NOT present, substitute, hash) AS presented")


def _traverse_to_root(
    leaf_groups: DataFrame, manifest: DataFrame, n_leaves: int
) -> DataFrame:
    """Follow parent pointers to the root; return each leaf group with its path and computed roots.

    Each leaf has its own position in ``first_run``, the hashes of its sibling group. At higher
    levels, all leaves of a group share one position.
    """

    def fold_hashes_expr(position_expr: str) -> str:
        child_hashes = (
            f"overlay(children PLACING leaf.folded FROM {_hash_offset(position_expr)})"
        )
        folded = f"if(children IS NULL, leaf.folded, {_hash_children(child_hashes)}) AS folded"
        return f"transform(leaves, leaf -> struct(leaf.place, leaf.doc_id, {folded}))"

    spark = manifest.sparkSession
    slice_size = max(
        n_leaves // (_SLICES_PER_TASK * shuffle_partitions(spark)), _MIN_SLICE_LEAVES
    )
    slice_expr = f"explode(sequence(first_leaf DIV {slice_size}, last_leaf DIV {slice_size})) AS slice"
    node_columns = ("node", "hash", "children", "parent", "place", "is_subroot")
    upper_nodes = coalesce_by_row_count(
        manifest.where("height > 1"), n_leaves
    ).selectExpr(*node_columns, slice_expr)
    proof_step = (
        f"struct(climb.place, {_remove_hash_at('children', 'climb.place')} AS siblings)"
    )
    # The recursion limit covers two stacked trees with 64-bit leaf counts.
    # LIMIT ALL disables Spark's row limit for recursive queries.
    return spark.sql(
        f"""
        WITH RECURSIVE climb(next_node, slice, place, leaves, first_run, path, subroot, reached)
        MAX RECURSION LEVEL 130 AS (
            SELECT above.parent, first_leaf DIV {slice_size}, above.place,
                   {fold_hashes_expr("leaf.place")},
                   children,
                   CAST(array() AS array<struct<place: int, siblings: binary>>),
                   if(above.is_subroot, above.hash, subroot),
                   coalesce(above.hash, subroot)
            FROM {{parties}} party LEFT JOIN {{inner}} above ON above.node = party.parent
            UNION ALL
            SELECT above.parent, climb.slice, above.place,
                   {fold_hashes_expr("climb.place")},
                   first_run,
                   array_append(path, {proof_step}),
                   if(above.is_subroot, above.hash, subroot),
                   above.hash
            FROM climb JOIN {{upper}} above ON above.node = next_node AND above.slice = climb.slice
        )
        SELECT * FROM climb WHERE next_node IS NULL LIMIT ALL
        """,
        parties=leaf_groups,
        inner=manifest.where("height > 0").select(*node_columns).hint("merge"),
        upper=Lookup.of(upper_nodes, "node", "slice").hinted(),
    )


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def _to_hex(hashes: str) -> str:
    return f"lower(hex({hashes}))"


def _hash_children(child_hashes: str) -> str:
    return f"unhex(sha2({_to_hex(child_hashes)}, 256))"


def _hash_offset(position_expr: str) -> str:
    return f"{_HASH_BYTES} * {position_expr} + 1"


def _remove_hash_at(hashes: str, position_expr: str) -> str:
    return f"overlay({hashes} PLACING X'' FROM {_hash_offset(position_expr)} FOR {_HASH_BYTES})"
