"""Corpus sharding with extendible hashing (Fagin et al., 1979).

A bucket holds the documents whose id hashes share its bit prefix. A bucket is split on the next bit
only if it exceeds the byte limit. As the corpus grows, only overflowing shards change, and a
document's shard can be determined from its id alone.

A bucket's id is its prefix with a leading 1 bit: the root is 1, and ``n`` splits into ``2n`` and
``2n + 1``. The directory is a table indexed by the leading hash bits. Documents are partitioned by
those bits, so the shard lookup and the write share a single shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from hoopcast.functions.expressions import to_columns
from hoopcast.llm.tables import checkpoint_rows, checkpoint_and_count
from hoopcast.operators.skew import (
    Lookup,
    counted_hot_keys,
    replicate_per_salt,
    with_origin_partition,
    with_salt,
)
from hoopcast.runtime import shuffle_partitions, create_local_df
from hoopcast.sources.filesystem import literal, write_folder

MAX_SHARD_BYTES = 16 << 20
HASH_BITS = 62
# Approximate maximum bytes written per task, unless a single shard is larger.
_BYTES_PER_TASK = 64 << 20
# Extra hash bits examined in an aggregation pass, beyond those needed for a uniform split.
_SPARE_BITS = 3

# A document's bucket id at the maximum depth.
_HASH_ADDRESS = (
    f"shiftrightunsigned(xxhash64(bigint(doc_id)), {64 - HASH_BITS}) | {1 << HASH_BITS}"
)
_SHARD_AGGREGATES = (
    "sum(n_docs) AS n_docs",
    "sum(n_bytes) AS n_bytes",
    "min(lowest) AS lowest",
    "max(highest) AS highest",
)


@dataclass(frozen=True)
class ShardDirectory:
    """Shard metadata for a corpus, and the number of hash bits used to index it.

    ``shards`` has the columns ``shard_id``, ``depth``, ``n_docs``, ``n_bytes``, ``oversized`` and,
    for oversized shards, the ``address`` shared by all their rows. Empty shards are included so
    that every possible id maps to a shard. Every shard has a depth of at least ``index_bits``.
    """

    shards: DataFrame
    index_bits: int

    def slots(self) -> DataFrame:
        """Return the shards with their directory ``slot``: the first ``index_bits`` prefix bits.

        Deeper shards share a slot, so a pair of ids with a long common hash prefix does not
        repeatedly double the directory size.
        """
        slot = f"shiftright(shard_id, depth - {self.index_bits}) AS slot"
        return self.shards.selectExpr(slot, "*")


def build_directory(
    docs: DataFrame, max_bytes: int = MAX_SHARD_BYTES
) -> ShardDirectory:
    """Split buckets until each shard holds at most ``max_bytes`` of uncompressed data.

    Row size covers all columns except an existing ``shard_id``. Strings and binary values count
    their byte length, nulls zero, other scalars eight bytes, and nested values the sum of their
    contents. A bucket exactly at the limit is not split, and duplicate rows are all counted. Rows
    with the same id cannot be split: if they, or one very long text, exceed the limit, they get a
    dedicated shard flagged as ``oversized``. Rows with a null id are skipped, and empty input
    produces one empty shard.
    """
    if max_bytes < 1:
        raise ValueError("a shard must be allowed at least one byte")
    with_address = _with_hash_address(docs)
    n_bytes = _estimate_bytes(
        F.col("document"), with_address.schema["document"].dataType
    )
    pending = checkpoint_rows(with_address.select("address", n_bytes.alias("n_bytes")))
    total_bytes = pending.agg(F.sum("n_bytes")).first()[0] or 0

    leaf_buckets = []
    min_depth = 0
    max_depth = min((total_bytes // max_bytes).bit_length() + _SPARE_BITS, HASH_BITS)
    while True:
        needs_split = f"splits AND depth = {max_depth}"
        buckets, n_to_split = checkpoint_and_count(
            _aggregate_buckets(pending, min_depth, max_depth, max_bytes), needs_split
        )
        leaf_buckets.append(buckets.where("NOT splits").drop("splits"))
        if not n_to_split:
            shards = reduce(DataFrame.union, leaf_buckets)
            return ShardDirectory(shards, shards.agg(F.min("depth")).first()[0])
        join_condition = F.expr(
            f"shiftright(address, {HASH_BITS - max_depth}) = shard_id"
        )
        buckets_to_split = buckets.where(needs_split).select("shard_id")
        pending = checkpoint_rows(
            pending.join(buckets_to_split, join_condition, "left_semi")
        )
        min_depth = max_depth
        max_depth = min(max_depth + 4 * _SPARE_BITS, HASH_BITS)


def assign_shards(
    docs: DataFrame, directory: ShardDirectory, gather: bool = False
) -> DataFrame:
    """Add or overwrite the ``shard_id`` column, dropping rows with a null ``doc_id``.

    With ``gather``, each shard's rows are co-located in one partition. The exception is an
    oversized shard with more rows than the per-task average, e.g. when one id accounts for a third
    of all rows, which is salted across partitions.
    """
    n_docs, n_bytes = directory.shards.agg(F.sum("n_docs"), F.sum("n_bytes")).first()
    n_tasks = max(n_bytes // _BYTES_PER_TASK, shuffle_partitions(docs.sparkSession))
    hot_keys = counted_hot_keys(
        directory.shards.where("oversized"), ["address"], n_docs, "n_docs"
    )
    # A constant salt would be optimised out of the join keys and cause an extra shuffle.
    join_keys = ["slot", "salt"] if hot_keys else ["slot"]
    slots = replicate_per_salt(directory.slots(), ["address"], hot_keys).select(
        *join_keys, "shard_id", "depth"
    )
    with_address = _with_hash_address(docs).selectExpr(
        "*",
        "hash(document.text) AS text_hash",
        f"shiftright(address, {HASH_BITS - directory.index_bits}) AS slot",
    )
    salted = with_salt(with_origin_partition(with_address), ["address"], hot_keys)
    return (
        (salted.repartition(n_tasks, *join_keys) if gather else salted)
        .join(Lookup.of(slots, *join_keys).hinted(), join_keys)
        .where(f"shiftright(address, {HASH_BITS} - depth) = shard_id")
        .select("document.*", "shard_id")
    )


def write_shards(docs: DataFrame, directory: ShardDirectory, base_path: str) -> None:
    """Write one Parquet file per non-empty shard, sorted by id.

    Data is written to ``<base_path>/shards/shard_id=<n>``, shard metadata to
    ``<base_path>/directory`` and the schema to ``<base_path>/schema``. These paths must not already
    exist. An oversized shard may be written as several files.
    """
    sharded = assign_shards(docs, directory, gather=True)
    sorted_df = sharded.sortWithinPartitions("shard_id", "doc_id")
    write_folder(
        sorted_df, f"{base_path}/shards", partitionBy="shard_id", compression="zstd"
    )
    write_folder(sharded.limit(0), f"{base_path}/schema")
    write_folder(directory.shards, f"{base_path}/directory")


def read_directory(spark: SparkSession, base_path: str) -> ShardDirectory:
    """Read the shard directory written by ``write_shards``."""
    shards = spark.read.parquet(literal(f"{base_path}/directory"))
    return ShardDirectory(shards, shards.agg(F.min("depth")).first()[0])


def read_shards(
    spark: SparkSession, base_path: str, condition: Column | str = "true"
) -> DataFrame:
    """Read the shards whose directory entry matches ``condition``.

    Only the matching partitions are opened, which avoids listing files for all other shards.
    """
    matching_shards = (
        read_directory(spark, base_path).shards.where("n_docs > 0").where(condition)
    )
    shard_ids = matching_shards.select("shard_id").toArrow()["shard_id"].to_pylist()
    empty_df = spark.read.parquet(literal(f"{base_path}/schema"))
    if not shard_ids:
        return empty_df
    paths = [
        literal(f"{base_path}/shards/shard_id={shard_id}") for shard_id in shard_ids
    ]
    return spark.read.load(
        paths, "parquet", empty_df.schema, basePath=f"{base_path}/shards"
    )


def find_documents(
    spark: SparkSession, base_path: str, doc_ids: Iterable[int]
) -> DataFrame:
    """Look up documents by id, reading only the shards that can contain them."""
    ids = list(doc_ids)
    ids_df = create_local_df(spark, zip(ids), "doc_id bigint").selectExpr(
        "doc_id", "'' AS text"
    )
    shard_id_rows = (
        assign_shards(ids_df, read_directory(spark, base_path))
        .select("shard_id")
        .collect()
    )
    shards = read_shards(
        spark,
        base_path,
        F.col("shard_id").isin([shard_id for (shard_id,) in shard_id_rows]),
    )
    return shards.where(F.col("doc_id").isin(ids))


def _with_hash_address(docs: DataFrame) -> DataFrame:
    valid_docs = docs.where("doc_id IS NOT NULL").drop("shard_id")
    return valid_docs.selectExpr("struct(*) AS document", f"{_HASH_ADDRESS} AS address")


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    zero = F.lit(0).cast("bigint")
    match data_type:
        case StringType() | BinaryType():
            size = F.octet_length(value)
        case StructType():
            size = sum(
                (
                    _estimate_bytes(value[field.name], field.dataType)
                    for field in data_type
                ),
                zero,
            )
        case ArrayType():
            size = F.reduce(
                value,
                zero,
                lambda acc, x: acc + _estimate_bytes(x, data_type.elementType),
            )
        case MapType():
            entry_type = (
                StructType()
                .add("key", data_type.keyType)
                .add("value", data_type.valueType)
            )
            size = _estimate_bytes(F.map_entries(value), ArrayType(entry_type))
        case _:
            size = F.when(value.isNotNull(), 8)
    return F.coalesce(size, zero)


def _aggregate_buckets(
    sizes: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Return the buckets reachable from ``min_depth`` to ``max_depth``, with a ``splits`` flag.

    Rows are aggregated once at ``max_depth`` and then rolled up into the shallower buckets.
    """
    deepest_buckets = (
        sizes.selectExpr("*", "1L AS n_docs", "address AS lowest", "address AS highest")
        .groupBy(*to_columns(f"shiftright(address, {HASH_BITS - max_depth}) AS cell"))
        .agg(*to_columns(*_SHARD_AGGREGATES))
    )
    ancestors = deepest_buckets.selectExpr(
        "*", f"explode(sequence({min_depth}, {max_depth})) AS depth"
    ).selectExpr("*", f"shiftright(cell, {max_depth} - depth) AS shard_id")
    # A split may leave one sibling empty, and an empty corpus still needs a root bucket.
    siblings = ancestors.where(f"depth > {min_depth}").selectExpr(
        "depth", "shard_id ^ 1 AS shard_id"
    )
    root = sizes.sparkSession.range(int(min_depth == 0)).selectExpr(
        "0 AS depth", "1L AS shard_id"
    )

    def must_split(over_clause: str = "") -> str:
        is_splittable = f"min(lowest) {over_clause} < max(highest) {over_clause}"
        return f"coalesce(sum(n_bytes) {over_clause} > {max_bytes} AND {is_splittable}, false)"

    return (
        ancestors.unionByName(siblings.union(root), allowMissingColumns=True)
        .groupBy("shard_id", "depth")
        .agg(*to_columns(*_SHARD_AGGREGATES, f"{must_split()} AS splits"))
        .selectExpr(
            "*", f"{must_split('OVER (PARTITION BY shard_id DIV 2)')} AS parent_splits"
        )
        .where(f"parent_splits OR depth = {min_depth}")
        .fillna(0, ["n_docs", "n_bytes"])
        .selectExpr(
            *("shard_id", "depth", "n_docs", "n_bytes", "splits"),
            f"n_bytes > {max_bytes} AS oversized",
            "if(oversized, lowest, NULL) AS address",
        )
    )
