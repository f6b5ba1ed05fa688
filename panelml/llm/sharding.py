"""Dealing rows out to shards on a consistent-hash ring with bounded loads.

The ring has a fixed number of cells. Each shard stands on it at several points (its virtual
nodes), and the rows of a cell go to the next point clockwise. A shard takes cells only up to its
capacity, a little over the mean; what doesn't fit goes on clockwise to the next shard with room.
Heavy cells are placed first, so that light ones fill what is left.

Rows are summed up per cell before anything is decided, so the plan has the same size for any input.
"""

from __future__ import annotations

from bisect import bisect_left
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelml.llm.staging import read_documents, staged

SHARDS = 24
CELLS = 1 << 16
POINTS = 64
SLACK = 0.0002


def ring_points(shards: int, points: int, cells: int) -> list[tuple[int, int]]:
    """(cell, shard) of all virtual nodes, clockwise; those of other shards stay when one is added."""
    place = lambda s, k: int.from_bytes(sha256(f"{s}/{k}".encode()).digest()[:8]) % cells
    return sorted((place(s, k), s) for s in range(shards) for k in range(points))


def place_cells(sizes: dict[int, int], shards: int, points: int = POINTS, cells: int = CELLS, slack: float = SLACK) -> dict[int, int]:
    """The shard of each cell. A cell that fits nowhere goes to the emptiest shard."""
    ring = ring_points(shards, points, cells)
    at = [cell for cell, _ in ring]
    capacity = (1 + slack) * sum(sizes.values()) / shards
    loads, out = [0] * shards, {}
    for cell, size in sorted(sizes.items(), key=lambda x: (-x[1], x[0])):
        turn, tried = bisect_left(at, cell), set()
        while len(tried) < shards:
            shard = ring[turn % len(ring)][1]
            if shard not in tried and loads[shard] + size <= capacity:
                break
            tried.add(shard)
            turn += 1
        else:
            shard = min(range(shards), key=lambda s: (loads[s], s))
        loads[shard] += size
        out[cell] = shard
    return out


def _cell(id_column: str, text_column: str) -> Column:
    """The row's place on the ring: by its id, or by its text without one."""
    key = F.xxhash64(F.col(id_column).cast("string"), F.when(F.col(id_column).isNull(), F.col(text_column)))
    return F.pmod(key, F.lit(CELLS)).cast("int")


def _size(text_column: str) -> Column:
    return F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long") + 8


def _plan(rows: DataFrame, shards: int) -> DataFrame:
    """(ring_cell, shard, first_slot), a row per cell in use, from rows (ring_cell, size)."""
    cells = rows.groupBy("ring_cell").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    placed = place_cells({r.ring_cell: r.size for r in cells}, shards)
    first, lines = [0] * shards, []
    for r in sorted(cells):
        shard = placed[r.ring_cell]
        lines.append(f"{r.ring_cell} {shard} {first[shard]}")
        first[shard] += r.n
    spark = rows.sparkSession
    plan = spark.range(1).select(F.explode(F.split(F.lit(",".join(lines)), ",")).alias("line")).where("line <> ''")
    part = F.split("line", " ")
    return plan.select(
        part[0].cast("int").alias("ring_cell"), part[1].cast("int").alias("shard"), part[2].cast("long").alias("first_slot")
    )


def add_shards(docs: DataFrame, shards: int = SHARDS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with a column ``shard`` from 0 to ``shards`` - 1, which replaces one of that name.

    Shards get about equal bytes: UTF-8 bytes of the text (none if null) and 8 for each row. Rows
    that repeat an id stay together. The text isn't shuffled: the plan has at most one row per cell
    of the ring (65,536) and is broadcast.
    """
    plan = _plan(docs.select(_cell(id_column, text_column).alias("ring_cell"), _size(text_column).alias("size")), shards)
    plan = F.broadcast(plan.select(F.col("ring_cell").alias("_ring_cell"), F.col("shard").alias("_shard")))
    rows = docs.drop("shard")
    joined = rows.join(plan, _cell(id_column, text_column) == F.col("_ring_cell"))
    return joined.select(*[rows[c] for c in rows.columns], F.col("_shard").alias("shard"))


def shard_listing(docs: DataFrame, shards: int = SHARDS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Where each row goes: id, size, text_crc32, shard, and slot (its number in the shard, from 0).

    Slots are numbered cell by cell, so no task holds a whole shard. A null text has size 8 and the
    checksum 0. Rows without an id are placed by their text.
    """
    rows = staged(
        docs.select(
            F.col(id_column),
            _size(text_column).alias("size"),
            F.crc32(F.coalesce(F.col(text_column), F.lit(""))).alias("text_crc32"),
            _cell(id_column, text_column).alias("ring_cell"),
        ),
        "sizes",
    )
    place = F.row_number().over(Window.partitionBy("ring_cell").orderBy(id_column, "text_crc32"))
    return (
        rows.withColumn("place", place)
        .join(F.broadcast(_plan(rows, shards)), "ring_cell")
        .select(id_column, "size", "text_crc32", "shard", (F.col("first_slot") + F.col("place") - 1).alias("slot"))
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of near equal bytes."""
    return shard_listing(read_documents(spark, data_dir, "doc_id", "text")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
