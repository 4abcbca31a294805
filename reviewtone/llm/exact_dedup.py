"""Exact deduplication using an extendible hash index on shared storage, built with DataFrame functions only.

Each text is keyed by a 64-bit hash. The directory maps the key prefix to a bucket, which covers a range of keys.
Each page of a bucket is processed by one task, which compares texts byte for byte and resolves hash collisions
by chaining. Correctness therefore never depends on hashes being unique.

Splitting cannot shrink a bucket skewed by duplicates of one text. Such a bucket gets overflow pages: its rows
are hash-partitioned across them by id, and only one entry per page and text is merged afterwards. Rows with
duplicate or null ids cannot be distributed that way, so these buckets are pre-aggregated before repartitioning.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    lit,
    octet_length,
    pmod,
    row_number,
    sequence,
    sha2,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from reviewtone.llm.tables import select_id_and_text
from reviewtone.llm.workspace import write_persistent_table, save, workspace
from reviewtone.operators.skew import repeat_rows

# Caps the directory at 2 ** MAX_DEPTH slots to bound its broadcast size.
MAX_DEPTH = 20
# Number of splits allowed beyond the average depth before a bucket gets overflow pages.
SPARE_DEPTH = 3
MIN_PAGE_BYTES = 256 * 2**10
MAX_PAGE_BYTES = 256 * 2**20
# Per-row overhead added to the text size, so that empty texts also count towards page capacity.
ROW_BYTES = 256


@dataclass(frozen=True)
class HashIndex:
    """The materialised tables of a hash index.

    ``buckets`` has one row per bucket: its local ``depth``, key ``prefix``, ``bytes``, ``first_page`` and ``pages``.
    ``entries`` has one row per page and distinct text: its ``key``, its position in the collision chain (``link``)
    and its ``members``, each a ``doc_id`` with a row count (``rows``).
    """

    buckets: DataFrame
    entries: DataFrame

    def copies(self) -> DataFrame:
        """Return the duplicate group of every indexed row, as described in ``find_exact_duplicates``."""
        join_keys = ["page", "key", "link"]
        overflow_entries = self.entries.filter("overflows")
        text_window = Window.partitionBy("key", "text")
        totals = overflow_entries.select(
            *join_keys,
            F.max("keep_id").over(text_window).alias("keep_id"),
            F.sum("group_size").over(text_window).alias("group_size"),
        )
        merged_entries = overflow_entries.drop("keep_id", "group_size").join(
            totals, join_keys
        )
        member_columns = ["keep_id", "group_size", "text_sha256", inline("members")]
        single_page_rows = self.entries.filter("NOT overflows").select(*member_columns)
        rows = single_page_rows.unionByName(
            repeat_rows(merged_entries.select(*member_columns), "rows")
        )
        is_kept = col("doc_id").eqNullSafe(col("keep_id"))
        return rows.select(
            "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "text_sha256"
        )


def find_exact_duplicates(
    docs: DataFrame, page_bytes: int | None = None, key_bits: int = 64
) -> DataFrame:
    """Group the rows of ``docs(doc_id, text)`` that have byte-identical text.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the group's largest id), ``group_size``, ``kept`` and
    ``text_sha256``. Null text is treated as empty, and null ids rank lowest. Every occurrence of a duplicate row
    is counted and returned. Texts are compared in full regardless of length. Empty input gives an empty result.
    """
    with workspace(docs.sparkSession, "hash-index") as work:
        return write_persistent_table(
            build_index(docs, work.folder, page_bytes, key_bits).copies(), "copies"
        )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate by text, keeping exactly one row with the largest ``doc_id`` and preserving all columns."""
    keys_to_keep = (
        find_exact_duplicates(docs)
        .filter("kept")
        .select(struct("doc_id", "text_sha256").alias("identity"))
    )
    join_key = struct(
        col("doc_id").cast("bigint").alias("doc_id"),
        sha2(_text(), 256).alias("text_sha256"),
    )
    rows = docs.select(join_key.alias("identity"), struct("*").alias("row"))
    # Deduplicate both sides before the shuffle to avoid hot keys in the join.
    return (
        rows.dropDuplicates(["identity"])
        .join(keys_to_keep.distinct(), "identity", "left_semi")
        .select("row.*")
    )


def build_index(
    docs: DataFrame, folder: str, page_bytes: int | None = None, key_bits: int = 64
) -> HashIndex:
    """Build a hash index of ``docs(doc_id, text)`` in a new ``folder``.

    ``page_bytes`` is the data size per task; by default there is roughly one page per shuffle partition.
    Reducing ``key_bits`` lengthens the collision chains but does not change the groups.
    """
    key = xxhash64("text").bitwiseAND(lit(-1 << (64 - key_bits)))
    rows = select_id_and_text(docs).withColumn("text", _text()).withColumn("key", key)
    slot_sizes = rows.groupBy(_key_prefix(MAX_DEPTH).alias("slot")).agg(
        F.sum(octet_length("text").cast("bigint") + ROW_BYTES).alias("bytes")
    )
    buckets = save(
        _split_buckets(save(slot_sizes, f"{folder}/loads"), page_bytes),
        f"{folder}/buckets",
    )
    global_depth, num_pages = buckets.agg(F.max("depth"), F.sum("pages")).first()

    directory = broadcast(_build_directory(buckets, global_depth or 0))
    bucketed_rows = rows.withColumn("slot", _key_prefix(global_depth or 0)).join(
        directory, "slot"
    )
    page = (col("first_page") + pmod(xxhash64("doc_id"), "pages")).cast("int")
    paged_rows = bucketed_rows.select(
        page.alias("page"),
        (col("pages") > 1).alias("overflows"),
        "key",
        "text",
        "doc_id",
    )
    overflow_counts = (
        paged_rows.filter("overflows")
        .groupBy(*paged_rows.columns)
        .agg(count("*").alias("rows"))
    )
    entries = (
        paged_rows.filter("NOT overflows")
        .withColumn("rows", lit(1))
        .unionByName(overflow_counts)
        .repartitionById(num_pages or 1, "page")
        .groupBy("page", "key", "text", "overflows")
        .agg(
            F.max("doc_id").alias("keep_id"),
            F.sum("rows").alias("group_size"),
            collect_list(struct("doc_id", "rows")).alias("members"),
        )
        .withColumn(
            "link", row_number().over(Window.partitionBy("page", "key").orderBy("text"))
        )
        .withColumn("text_sha256", sha2("text", 256))
    )
    return HashIndex(buckets, save(entries, f"{folder}/entries"))


def _split_buckets(slot_sizes: DataFrame, page_bytes: int | None) -> DataFrame:
    """Split oversized buckets on the next key bit, up to the depth limit, and number the pages in key order.

    All prefix sizes are known up front, so the splits are computed in one pass: a prefix becomes a bucket
    if its parent exceeds the page capacity and it either fits in a page or is at the depth limit.
    """
    total_bytes = slot_sizes.agg(F.sum("bytes")).first()[0] or 0
    num_partitions = int(
        slot_sizes.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    capacity = page_bytes or min(
        max(3 * total_bytes // (2 * num_partitions), MIN_PAGE_BYTES), MAX_PAGE_BYTES
    )
    depth_limit = min((total_bytes // capacity).bit_length() + SPARE_DEPTH, MAX_DEPTH)
    depth, size = col("depth"), col("bytes")
    prefixes = (
        slot_sizes.withColumn("depth", explode(sequence(lit(0), lit(depth_limit))))
        .groupBy(
            "depth", expr(f"shiftright(slot, {MAX_DEPTH} - depth)").alias("prefix")
        )
        .agg(F.sum(size).alias("bytes"))
        .withColumn(
            "parent_bytes",
            F.sum(size).over(Window.partitionBy("depth", shiftright("prefix", 1))),
        )
    )
    is_candidate = (depth == 0) | (col("parent_bytes") > capacity)
    buckets = prefixes.filter(
        is_candidate & ((size <= capacity) | (depth == depth_limit))
    ).drop("parent_bytes")
    key_order_window = Window.orderBy(expr(f"shiftleft(prefix, {MAX_DEPTH} - depth)"))
    num_pages = ceil(size / capacity)
    return buckets.withColumns(
        {
            "pages": num_pages,
            "first_page": F.sum(num_pages).over(key_order_window) - num_pages,
        }
    )


def _build_directory(buckets: DataFrame, global_depth: int) -> DataFrame:
    """Build the directory at ``global_depth``, mapping ``2 ** (global_depth - depth)`` slots to each bucket."""
    depth_diff = f"{global_depth} - depth"
    slots = expr(
        f"sequence(shiftleft(prefix, {depth_diff}), shiftleft(prefix + 1, {depth_diff}) - 1)"
    )
    return buckets.select(explode(slots).alias("slot"), "first_page", "pages")


def _key_prefix(num_bits: int) -> Column:
    return shiftright(shiftrightunsigned("key", 64 - MAX_DEPTH), MAX_DEPTH - num_bits)


def _text() -> Column:
    return coalesce(col("text").cast("string"), lit(""))
