"""Link embedding vectors with a high cosine, over an inverted multi-index.

Two codebooks, fitted on the two halves of the vectors, divide the space into a grid of
cells. Every vector lives in one cell and visits others, nearest first, as far as the target
recall asks for. Neighbouring cells form districts: a vector is sent once to each district that
it visits, in blocks that fit a task, and cosines are checked there cell by cell.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from shoplake.llm.blocks import whole_groups
from shoplake.llm.components import components
from shoplake.llm.ragged import bounds, gather
from shoplake.session import new_run_dir

#: Components of the residents that a task holds at once; there may be twice as many of visitors.
HELD_PARTS = 1_000_000
#: Pairs whose cosines are held at once.
PAIRS = 4_000_000
#: Vectors that are compared with all others, to see how far apart linked ones live.
PROBES = 2000


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True, initial=1e-300)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances of all points to all centres."""
    square = (points**2).sum(axis=1)[:, None] + (centres**2).sum(axis=1) - 2 * points @ centres.T
    return np.maximum(square, 0)


def codebook(points: np.ndarray, size: int, rounds: int = 12) -> np.ndarray:
    """Centres of ``points`` by k-means, started from points spread over the sample."""
    centres = np.unique(points[np.linspace(0, len(points) - 1, size).astype(int)], axis=0)
    for _ in range(rounds):
        nearest = distances(points, centres).argmin(axis=1)
        count = np.bincount(nearest, minlength=len(centres))
        total = np.zeros_like(centres)
        np.add.at(total, nearest, points)
        centres = np.where(count[:, None] > 0, total / np.maximum(count, 1)[:, None], centres)
    return np.unique(centres, axis=0)


@dataclass
class Grid:
    """Product of two codebooks; a cell's number is ``first * len(second) + second``."""

    first: np.ndarray
    second: np.ndarray

    def detours(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For both halves, how much farther (squared) each centre lies than the nearest one."""
        half = self.first.shape[1]
        found = distances(vectors[:, :half], self.first), distances(vectors[:, half:], self.second)
        return found[0] - found[0].min(axis=1, keepdims=True), found[1] - found[1].min(axis=1, keepdims=True)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        a, b = (d.argmin(axis=1) for d in self.detours(vectors))
        return a * len(self.second) + b

    def visits(self, vectors: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
        """Rows, and the cells that each visits: its own, and all with a detour up to ``reach``.

        For each near centre of the first half, those of the second are taken nearest first.
        """
        first, second = self.detours(vectors)
        order = np.argsort(second, axis=1)
        ranked = np.take_along_axis(second, order, axis=1)
        row, a = np.nonzero(first <= reach)
        n = (ranked[row] <= (reach - first[row, a])[:, None]).sum(axis=1)
        b = gather(order.reshape(-1), row * len(self.second), n)
        return np.repeat(row, n), np.repeat(a, n) * len(self.second) + b

    def districts(self, size: int) -> np.ndarray:
        """The district of each cell; either codebook's neighbouring centres form up to ``size`` groups."""
        a, b = (distances(half, codebook(half, min(size, len(half)))).argmin(axis=1) for half in (self.first, self.second))
        return (a[:, None] * size + b).reshape(-1)

    def meeting(self, vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Smallest reach at which each vector and its other one meet, in either one's cell."""
        ways, each = [], np.arange(len(vectors))
        for guest, host in ((vectors, others), (others, vectors)):
            (first, second), cell = self.detours(guest), self.cells(host)
            ways.append(first[each, cell // len(self.second)] + second[each, cell % len(self.second)])
        return np.minimum(*ways)

    def reach_of_made_up(self, points: np.ndarray, cosine: float, recall: float) -> float:
        """Reach at which ``recall`` of the points meet a made-up neighbour just at ``cosine``.

        It lies towards another point, as real differences follow the data's main directions.
        """
        aside = np.roll(points, 1, axis=0)
        aside = aside - (aside * points).sum(axis=1, keepdims=True) * points
        aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-300)
        near = cosine * points + math.sqrt(1 - cosine**2) * aside
        return float(np.quantile(self.meeting(points, near), recall, method="higher"))


def vectors_of(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def reach_of_links(classes: DataFrame, grid: Grid, keys: pa.Array, points: np.ndarray, cosine: float,
                   recall: float) -> float:
    """Reach at which ``recall`` of the points meet their farthest link, 0 if none has a link.

    The points, whose keys are given, are compared with all vectors.
    """
    def farthest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least, reach = np.full(len(points), math.inf), np.zeros(len(points))
        for batch in batches:
            for start in range(0, len(batch), 2000):
                part = batch.slice(start, 2000)
                vectors = unit(vectors_of(part["vector"]))
                found = vectors @ points.T
                same = pc.index_in(part["key"], value_set=keys).to_numpy(zero_copy_only=False)
                itself = np.flatnonzero(~np.isnan(same))
                found[itself, same[itself].astype(int)] = math.inf
                found[found < cosine] = math.inf
                row = found.argmin(axis=0)
                found = found[row, np.arange(len(points))]
                new = np.flatnonzero(found < least)
                least[new], reach[new] = found[new], grid.meeting(points[new], vectors[row[new]])
        some = np.flatnonzero(least < math.inf)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(least[some]), pa.array(reach[some])],
                                         names=["point", "cosine", "reach"])

    found = (classes.select("key", "vector").mapInArrow(farthest, "point long, cosine double, reach double")
             .groupBy("point").agg(F.min_by("reach", "cosine").alias("reach")).toArrow()["reach"].to_numpy())
    return float(np.quantile(found, recall, method="higher")) if len(found) else 0.0


def meetings(who: np.ndarray, home: np.ndarray, cell: np.ndarray, visited: np.ndarray,
             ends_of: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each cell of the residents ``home``: those of ``who`` that visit it, in parts, and its residents."""
    home = home[np.argsort(cell[home], kind="stable")]
    cells, start = np.unique(cell[home], return_index=True)
    n = ends_of[who + 1] - ends_of[who]
    guest, at = np.repeat(who, n), gather(visited, ends_of[who], n)
    order = np.argsort(at, kind="stable")
    guest, low, high = guest[order], np.searchsorted(at[order], cells), np.searchsorted(at[order], cells, "right")
    for residents, a, b in zip(np.split(home, start[1:]), low, high):
        step = max(1, PAIRS // len(residents))
        yield from ((guest[k:min(k + step, b)], residents) for k in range(a, b, step))


def links_in_districts(batches: Iterator[pa.RecordBatch], cosine: float) -> Iterator[pa.RecordBatch]:
    """For visitors and residents of a block pair: the links of each, and its star's centre.

    A pair that meets in both cells counts for the visitor in each. One that meets only here,
    as the resident does not visit the visitor's cell, counts for both.
    """
    for table, ends in whole_groups(batches, ["district", "low", "high"], 2 << 20):
        vectors = unit(vectors_of(table["vector"].combine_chunks()))
        keys, copies = table["key"].to_numpy(), table["copies"].to_numpy()
        visitor, cell = table["visitor"].to_numpy(), table["cell"].to_numpy()
        visits = table["visits"].combine_chunks()
        visited, ends_of = visits.flatten().to_numpy(), bounds(visits.value_lengths().to_numpy())
        out = []
        sides = ((a + np.flatnonzero(visitor[a:b]), a + np.flatnonzero(~visitor[a:b])) for a, b in zip(ends[:-1], ends[1:]))
        for who, home in (met for guests, hosts in sides for met in meetings(guests, hosts, cell, visited, ends_of)):
            link = vectors[who] @ vectors[home].T >= cosine
            link &= keys[who][:, None] != keys[home]
            if not link.any():
                continue
            cells, place = np.unique(cell[who], return_inverse=True)
            n = ends_of[home + 1] - ends_of[home]
            back, host = gather(visited, ends_of[home], n), np.repeat(np.arange(len(home)), n)
            at = np.minimum(np.searchsorted(cells, back), len(cells) - 1)
            returned = np.zeros((len(cells), len(home)), bool)
            returned[at[cells[at] == back], host[cells[at] == back]] = True
            only_here = copies[who] @ (link & ~returned[place])
            centre = np.arange(len(home))
            while True:
                of_visitor = np.where(link, centre, len(home)).min(axis=1)
                of_home = np.where(link, of_visitor[:, None], len(home)).min(axis=0)
                if (of_home >= centre).all():
                    break
                centre = np.minimum(centre, of_home)
            some, here = link.any(axis=1), link.any(axis=0)
            out.append((keys[who][some], (link @ copies[home])[some], keys[home][of_visitor[some]]))
            out.append((keys[home][here], only_here[here], keys[home][centre[here]]))
        if out:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(x), t) for x, t in zip(zip(*out), (pa.binary(), pa.int64(), pa.binary()))],
                names=["a", "links", "b"])


def fingerprint(vector: Column) -> Column:
    return F.concat(*(F.unhex(F.lpad(F.hex(F.xxhash64(F.lit(k), vector)), 16, "0")) for k in (1, 2)))


def near_vectors(df: DataFrame, cosine: float = 0.9, id_column: str = "vec_id", vector_column: str = "embedding",
                 recall: float = 0.99, most_fitted: int = 20_000, cell_rows: int = 200) -> DataFrame:
    """Link vectors with a cosine of at least ``cosine`` (in double precision).

    Returns for every row its id, ``n_links`` (other rows linked directly), ``component_id``
    (smallest id that links lead to, its own included) and ``kept`` (whether that is its own).
    Vectors that are null, empty or zero, hold null or non-finite parts, or have another length
    than most link with nothing. Equal vectors are compared once and count as linked copies.
    At least about ``recall`` of the pairs just at ``cosine`` are found, and more of the closer
    ones; 1 compares everything. The codebooks are fitted on at most ``most_fitted`` vectors, chosen
    by a hash; they grow with the number of vectors so that a cell holds about ``cell_rows``. How far
    visits reach is measured on the true links of ``PROBES`` of these vectors, found by comparing them
    with all others, and on made-up neighbours, as the vectors may have few links or none.
    """
    spark = df.sparkSession
    folder = new_run_dir(spark, "near-vectors")
    vector = F.col(vector_column)
    good = (F.coalesce(F.forall(vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))), F.lit(False))
            & F.exists(vector, lambda x: x != 0))
    rows = df.select(F.col(id_column).alias("id"), F.when(good, vector).alias("vector"))
    length = rows.where("vector is not null").groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.withColumn("vector", F.when(F.size("vector") == (length.n if length else 0), F.col("vector")))
    rows = rows.withColumn("key", F.when(F.col("vector").isNotNull(), fingerprint(F.col("vector"))))
    (rows.where("key is not null").groupBy("key").agg(F.count("*").alias("copies"), F.min("id").alias("id"),
                                                      F.first("vector").alias("vector")).write.parquet(f"{folder}/classes"))
    classes = spark.read.parquet(f"{folder}/classes")
    sample = classes.select("key", "vector").orderBy(F.xxhash64("key")).limit(most_fitted).toArrow().combine_chunks()
    if not len(sample):
        return df.select(id_column, F.lit(0).cast("long").alias("n_links"), F.col(id_column).alias("component_id"),
                         F.lit(True).alias("kept"))
    points = unit(vectors_of(sample["vector"].combine_chunks()))
    size, half = max(1, min(len(points), round(math.sqrt(classes.count() / cell_rows)))), -(-points.shape[1] // 2)
    grid = Grid(codebook(points[:, :half], size), codebook(points[:, half:], size))
    reach = math.inf if recall >= 1 else max(
        grid.reach_of_made_up(points[:PROBES], cosine, recall),
        reach_of_links(classes, grid, sample["key"].combine_chunks()[:PROBES], points[:PROBES], cosine, recall))
    held = max(1, HELD_PARTS // points.shape[1])
    district = grid.districts(max(1, round(size * math.sqrt(2 * cell_rows / held))))   # half full on average

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 2000):
                part = batch.slice(start, 2000)
                vectors = unit(vectors_of(part["vector"]))
                row, cell = grid.visits(vectors, reach)
                visits = np.unique(np.stack([row, cell], axis=1), axis=0)
                tours = np.unique(np.stack([row, district[cell]], axis=1), axis=0)
                lists = [pa.ListArray.from_arrays(pa.array(np.searchsorted(x[:, 0], np.arange(len(part) + 1)), pa.int32()),
                                                  pa.array(x[:, 1])) for x in (visits, tours)]
                home = grid.cells(vectors)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(home), pa.array(district[home]), *lists],
                                                 names=[*part.schema.names, "cell", "district", "visits", "tour"])

    kind = rows.schema["vector"].dataType.simpleString()
    (classes.select("key", "copies", "vector")
     .mapInArrow(place, f"key binary, copies long, vector {kind}, cell long, district long, "
                       "visits array<long>, tour array<long>")
     .write.parquet(f"{folder}/placed"))
    placed = spark.read.parquet(f"{folder}/placed")
    homes = placed.groupBy("district").agg(F.ceil(F.count("*") / held).cast("int").alias("home_blocks"))
    guests = (placed.select(F.explode("tour").alias("district")).groupBy("district")
              .agg(F.ceil(F.count("*") / (2 * held)).cast("int").alias("guest_blocks")))
    sizes = homes.join(guests, "district")

    def dealt(members: DataFrame, own: str, other: str, visitor: bool) -> DataFrame:
        """A member joins one block of its own side, and meets all blocks of the other side."""
        low, high = ("high", "low") if visitor else ("low", "high")
        return members.join(sizes, "district").select(
            "district", "key", "copies", "vector", F.lit(visitor).alias("visitor"), "cell", "visits",
            F.pmod(F.xxhash64("key"), F.col(own)).cast("int").alias(low),
            F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(high))

    residents = dealt(placed, "home_blocks", "guest_blocks", False)
    visitors = dealt(placed.withColumn("district", F.explode("tour")), "guest_blocks", "home_blocks", True)
    (residents.unionByName(visitors).repartition("district", "low", "high").sortWithinPartitions("district", "low", "high")
     .mapInArrow(lambda batches: links_in_districts(batches, cosine), "a binary, links long, b binary")
     .write.parquet(f"{folder}/links"))
    links = spark.read.parquet(f"{folder}/links")
    found = (classes.join(links.groupBy(F.col("a").alias("key")).agg(F.sum("links").alias("links")), "key", "left")
             .join(components(links.select("a", "b")).withColumnRenamed("node", "key"), "key", "left")
             .withColumn("component", F.coalesce("component", "key")))
    least = found.groupBy("component").agg(F.min("id").alias("component_id"))
    found = found.join(least, "component").select(
        "key", "component_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    return rows.drop("vector").join(found, "key", "left").select(
        F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce("component_id", "id").eqNullSafe(F.col("id")).alias("kept"))


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of all embeddings, whatever their labels."""
    return near_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
