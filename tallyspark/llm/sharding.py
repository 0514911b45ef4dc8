"""Cut a table into shards of nearly equal size without parting equal texts.

Documents are ordered by a hash of their text, so equal texts are neighbours.
The order is summed up in a fixed number of atoms, ranges of the hash that are
never cut.  The smallest capacity with which the shards can hold all atoms in
order is found by binary search, and the shards are cut at it.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.llm.common import free_name, read_table, stored

ATOM_BITS = 16
ROW_BYTES = 16


def smallest_capacity(sizes: list[int], shards: int) -> int:
    """The least capacity with which ``shards`` contiguous parts can hold all sizes in order."""
    total = [0, *accumulate(sizes)]
    low, high = max([0, *sizes, -(-total[-1] // shards)]), total[-1]
    while low < high:
        middle, at = (low + high) // 2, 0
        for _ in range(shards):
            at = bisect_right(total, total[at] + middle) - 1
        low, high = (low, middle) if at == len(sizes) else (middle + 1, high)
    return low


def cut(sizes: list[int], shards: int) -> list[int]:
    """First positions of shards 1 and up.

    No shard exceeds the smallest capacity.  Within that limit each cut is as
    near as can be to an equal share of what is left, so that the last shards
    are not left empty.
    """
    total, capacity = [0, *accumulate(sizes)], smallest_capacity(sizes, shards)
    earliest = [len(sizes)]  # from which the shards that follow can hold the rest
    for _ in range(shards - 1):
        earliest.append(bisect_left(total, total[earliest[-1]] - capacity))
    cuts, at = [], 0
    for left in range(shards, 1, -1):
        share = total[at] + (total[-1] - total[at]) / left
        near = bisect_left(total, share)
        if near and share - total[near - 1] < total[near] - share:
            near -= 1
        latest = bisect_right(total, total[at] + capacity) - 1
        at = min(max(near, earliest[left - 1], at), latest)
        cuts.append(at)
    return cuts


def _size(text: str) -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_BYTES


def with_shards(docs: DataFrame, shards: int, text: str = "text", name: str = "shard") -> DataFrame:
    """Add the shard, from 0, of every row as column ``name``, followed by underscores if that is taken.

    A row's size is that of its text in UTF-8 plus ``ROW_BYTES``.  Rows with
    equal texts get the same shard, null counting as empty.  If one text
    holds more than a shard's share, its shard is larger than the others.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    atom = F.shiftright(F.xxhash64(F.coalesce(text, F.lit(""))), 64 - ATOM_BITS).cast("int")
    sums = docs.select(atom.alias("atom"), _size(text).alias("size")).groupBy("atom").agg(F.sum("size")).collect()
    atoms = sorted((a, size) for a, size in sums)
    firsts = [atoms[i][0] if i < len(atoms) else 1 << ATOM_BITS for i in cut([size for _, size in atoms], shards)]
    bounds = F.array(*map(F.lit, firsts)).cast("array<int>")
    return docs.withColumn(free_name(docs, name), F.aggregate(bounds, F.lit(0), lambda n, first: n + (first <= atom).cast("int")))


def with_slots(rows: DataFrame, shard: str = "shard") -> DataFrame:
    """Number the rows of each ``shard`` from 0 without gaps, as column ``slot``.

    The rows are written first.  Each file's part of a shard is then numbered
    on its own and moved by the number of rows in earlier files, so a large
    shard is never gathered in one task.  Underscores follow the new column's
    name if it is taken.
    """
    file, row, within, start, slot = (free_name(rows, name) for name in ("file", "row", "within", "start", "slot"))
    placed = stored(rows, "shards").select("*", F.col("_metadata.file_path").alias(file), F.col("_metadata.row_index").alias(row))
    before = Window.partitionBy(shard).orderBy(file).rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy(shard, file).agg(F.count(F.lit(1)).alias(start)).select(
        shard, file, F.coalesce(F.sum(start).over(before), F.lit(0)).alias(start))
    numbered = placed.withColumn(within, F.row_number().over(Window.partitionBy(shard, file).orderBy(row)) - 1)
    return numbered.join(starts, [shard, file]).select(*rows.columns, (F.col(start) + F.col(within)).alias(slot))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and place within it of every document, in 40 shards of nearly equal bytes."""
    docs = with_shards(read_table(spark, data_dir, "documents").select("doc_id", "text"), 40)
    rows = docs.select("doc_id", _size("text").alias("size"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), "shard")
    return with_slots(rows).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
