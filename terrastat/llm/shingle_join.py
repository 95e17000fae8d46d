"""Exact Jaccard join of texts by their word shingles.

Sets are ordered by how rare their shingles are. Two similar sets must share
several of the rarest ones, so only these go into an index of lists. Two
relations between sets save most comparisons:

* within a list, entries whose size or position rules out a link are skipped;
* in long lists, as groups of near copies make them, all sets are compared with
  one pivot. How they compare with each other then follows from the few
  shingles in which each differs from the pivot, which are looked up in lists of
  their own.

No pair of sets over the threshold is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terrastat.llm.components import connected_components
from terrastat.llm.texts import with_computed
from terrastat.llm.workers import keep_latest, return_memory, share_package
from terrastat.session import fresh_folder
from terrastat.sources.store import scratch_tables, write_files
from terrastat.sources.tables import read_table

# Shingles are counted in this many cells; the counts (8 MB) go to every task.
CELLS = 1 << 21
CELL_PARTS = 8
# So many of the shingles that turn out to be in many texts' lists are told to every task (12 MB), the most frequent first.
FREQUENT = 1_000_000
# Rare shingles that two sets have to share before they are compared.
SHARED = 4
# Lists with more sets than this are compared through a pivot.
SHORT_LIST = 16
# Word hashes weigh letters by its powers.
FACTOR = 0xD1342543DE82EF95
# Up to this many ids are broadcast to pick texts; more are joined by shuffling.
BROADCAST_IDS = 1_000_000


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class Shingler:
    """Sets of hashed word shingles of whole texts."""

    def __init__(self, words: int):
        self.words = words
        self.visible = np.ones(256, dtype=np.int8)
        self.visible[[32, *range(9, 14)]] = 0
        self.letters = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        self.powers = np.full(1, FACTOR, dtype=np.uint64)

    def _words(self, text: str) -> np.ndarray:
        """A hash of each word: its letters' values times powers of their places."""
        letters = np.frombuffer(text.encode("utf-8").lower(), dtype=np.uint8)
        edges = np.flatnonzero(np.diff(self.visible[letters], prepend=0, append=0))
        starts, sizes = edges[::2], edges[1::2] - edges[::2]
        if not len(starts):
            return np.empty(0, dtype=np.uint64)
        while len(self.powers) < sizes.max():
            self.powers = np.cumprod(np.full(2 * int(sizes.max()), FACTOR, dtype=np.uint64))
        first = np.cumsum(sizes) - sizes
        place = np.arange(sizes.sum()) - np.repeat(first, sizes)
        values = self.letters[letters[place + np.repeat(starts, sizes)]] * self.powers[place]
        return mixed(np.add.reduceat(values, first) + sizes.astype(np.uint64))

    def set_of(self, text: str | None) -> np.ndarray:
        """Sorted hashes of the distinct shingles; the whole text if it has fewer words."""
        words = self._words(text or "")
        if not len(words):
            return words
        size = min(self.words, len(words))
        found = np.full(len(words) - size + 1, size, dtype=np.uint64)
        for j in range(size):
            found = mixed(found + words[j:len(words) - size + 1 + j])
        return np.unique(found)


@keep_latest
def shingler(words: int) -> Shingler:
    return Shingler(words)


def shingle_counts(df: DataFrame, words: int) -> np.ndarray:
    """How many texts have a shingle in each cell, over all texts; the size is fixed."""
    @return_memory
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(CELLS, dtype=np.uint32)
        for batch in batches:
            for text in batch.column("text"):
                np.add.at(counts, (shingler(words).set_of(text.as_py()) & np.uint64(CELLS - 1)).astype(np.int64), 1)
        parts = [part.tobytes() for part in np.split(counts, CELL_PARTS)]
        yield pa.RecordBatch.from_arrays([pa.array(range(CELL_PARTS), pa.int32()), pa.array(parts, pa.binary())],
                                         names=["part", "counts"])

    @return_memory
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts"), strict=True):
                totals[part] = totals.get(part, 0) + np.frombuffer(counts.as_buffer(), dtype=np.uint32)
        yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int32()), pa.array([t.tobytes() for t in totals.values()], pa.binary())],
                                         names=["part", "counts"])

    kind = "part int, counts binary"
    rows = (df.select("text").mapInArrow(count, kind).repartition(CELL_PARTS, "part").mapInArrow(add, kind).collect())
    total = np.zeros((CELL_PARTS, CELLS // CELL_PARTS), dtype=np.uint32)
    for row in rows:
        total[row.part] = np.frombuffer(row.counts, dtype=np.uint32)
    return total.ravel()


def _needed(size, percent: int):
    """The smallest overlap of a set of this size with any set similar enough."""
    return (size * percent + 99) // 100


class RareFirst:
    """Puts the shingles of a set in one order for all sets, the rarest first.

    Cells tell how rare a shingle is, but each cell counts many shingles on a
    large corpus. ``frequent`` (sorted upper halves of hashes) with their
    ``uses`` come last, however rare their cells are.
    """

    def __init__(self, cells: np.ndarray, frequent: np.ndarray | None = None, uses: np.ndarray | None = None):
        self.cells, self.frequent, self.uses = cells, frequent, uses

    def first(self, hashes: np.ndarray, count: int) -> np.ndarray:
        weights = self.cells[(hashes & np.uint64(len(self.cells) - 1)).astype(np.int64)].astype(np.int64)
        if self.frequent is not None and len(self.frequent):
            upper = (hashes >> np.uint64(32)).astype(np.uint32)
            place = np.minimum(np.searchsorted(self.frequent, upper), len(self.frequent) - 1)
            weights = np.where(self.frequent[place] == upper, (1 << 32) + self.uses[place], weights)
        return hashes[np.argsort(weights, kind="stable")[:count]]


def _prefix(size: int, percent: int) -> int:
    """How many of its rarest shingles a set needs to meet every similar one SHARED times."""
    return min(size - _needed(size, percent) + SHARED, size)


def frequent_shingles(df: DataFrame, words: int, percent: int, order: Broadcast) -> tuple[np.ndarray, np.ndarray]:
    """Upper halves of shingles that are among the rarest of more than SHORT_LIST texts, and of how many; at most FREQUENT.

    Twice as many of each text's rarest are counted as it needs, as others move up when frequent ones go last.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    @return_memory
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make, rare = shingler(words), order.value
        for batch in batches:
            sets = (make.set_of(text.as_py()) for text in batch.column("text"))
            found = [rare.first(hashes, 2 * _prefix(len(hashes), percent)) for hashes in sets]
            hashes = (np.concatenate([*found, np.empty(0, np.uint64)]) >> np.uint64(32)).astype(np.uint32)
            part = hashes % np.uint32(parts)
            hashes = hashes[np.argsort(part, kind="stable")]
            cuts = np.cumsum(np.bincount(part, minlength=parts))[:-1]
            yield pa.RecordBatch.from_arrays([pa.array(range(parts), pa.int32()), pa.array([x.tobytes() for x in np.split(hashes, cuts)], pa.binary())],
                                             names=["part", "hashes"])

    @return_memory
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [np.frombuffer(value.as_buffer(), dtype=np.uint32) for batch in batches for value in batch.column("hashes")]
        hashes, uses = np.unique(np.concatenate([*found, np.empty(0, np.uint32)]), return_counts=True)
        often = uses > SHORT_LIST
        yield pa.RecordBatch.from_arrays([pa.array(hashes[often].astype(np.int64)), pa.array(uses[often].astype(np.int64))], names=["shingle", "uses"])

    rows = (df.select("text").mapInArrow(deal, "part int, hashes binary").repartition("part").mapInArrow(count, "shingle long, uses long")
            .orderBy(F.desc("uses"), "shingle").limit(FREQUENT).toArrow())
    hashes = rows.column("shingle").to_numpy().astype(np.uint32)
    by_hash = np.argsort(hashes)
    return hashes[by_hash], rows.column("uses").to_numpy()[by_hash]


def _rarest(df: DataFrame, words: int, percent: int, order: Broadcast) -> DataFrame:
    """Add n_shingles, set_key (a digest of the set) and rarest (hashes, rarest first) to each text."""
    def start():
        rare, make = order.value, shingler(words)

        def compute(texts):
            sets = [make.set_of(text) for text in texts]
            return [[len(hashes) for hashes in sets], [xxhash.xxh3_128_digest(hashes.tobytes()) for hashes in sets],
                    [rare.first(hashes, _prefix(len(hashes), percent)).view(np.int64) for hashes in sets]]

        return compute

    fields = {"n_shingles": "bigint", "set_key": "binary", "rarest": "array<bigint>"}
    return with_computed(df, "text", fields, start).drop("text")


def bounded_broadcast(ids: DataFrame) -> DataFrame:
    """A stored table of ids, marked for broadcast if it has few enough rows."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def _shingle_sets(ids: DataFrame, texts: DataFrame, words: int, store: Callable) -> DataFrame:
    """(id, shingles: the whole set) for the given ids, stored."""
    known = ids.distinct().checkpoint()
    chosen = texts.join(bounded_broadcast(known), F.col("doc_id") == F.col("id"), "left_semi")

    def start():
        make = shingler(words)
        return lambda rows: [[make.set_of(text).tobytes() for text in rows]]

    return store(with_computed(chosen, "text", {"shingles": "binary"}, start).select(F.col("doc_id").alias("id"), "shingles"), "whole-sets")


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of ids whose sets are similar enough."""
    @return_memory
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column("left"), batch.column("right"), strict=True):
                x, y = (np.frombuffer(v.as_buffer(), dtype=np.uint64) for v in (left, right))
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    joined = pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
    return joined.select("a", "b", "left", "right").mapInArrow(compare, "a long, b long")


DIFFERENCE = "pivot long, id long, size long, near boolean, differs long, kept int, shingles array<long>"


def _differences(members: DataFrame, sets: DataFrame, percent: int, store: Callable) -> DataFrame:
    """The shingles in which each member (pivot, id) differs from its pivot.

    Two members differ by exactly the shingles in which one of them differs from
    the pivot and the other does not. ``near`` marks members linked to the pivot
    itself; two of them need no comparison. ``kept`` is how many of its rarest
    differences a member has to look up to find all others that it can be linked to.
    """
    @return_memory
    def tell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for left, right in zip(batch.column("left"), batch.column("right"), strict=True):
                p, x = (np.frombuffer(v.as_buffer(), dtype=np.uint64) for v in (left, right))
                shingles = np.setxor1d(p, x, assume_unique=True)
                differs = len(shingles)
                near = (100 + percent) * differs <= (100 - percent) * (len(x) + len(p))
                # The fewest differences that this member and another one have in common if they are linked.
                if near:
                    common = -(-((100 + percent) * differs - (100 - percent) * (len(x) - len(p))) // (2 * (100 + percent)))
                else:
                    common = -(-(percent * differs - (100 - percent) * len(x)) // percent)
                rows.append((len(x), near, differs, max(differs - max(common, 1) + 1, 0), shingles.view(np.int64)))
            kinds = (pa.int64(), pa.bool_(), pa.int64(), pa.int32(), pa.list_(pa.int64()))
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)] if rows else [pa.array([], k) for k in kinds]
            yield pa.RecordBatch.from_arrays([batch.column("pivot"), batch.column("id"), *columns],
                                             names=["pivot", "id", "size", "near", "differs", "kept", "shingles"])

    both = members.join(sets.toDF("pivot", "left"), "pivot").join(sets.toDF("id", "right"), "id").select("pivot", "id", "left", "right")
    return store(both.mapInArrow(tell, DIFFERENCE), "set-differences")


def _central_pivots(differences: DataFrame) -> DataFrame:
    """The same groups (pivot, id) with the member as pivot that differs least from what most of them have.

    Most members of a group of near copies are then linked to their pivot, and only the others are compared.
    """
    each = differences.select("pivot", "id", F.explode("shingles").alias("shingle"))
    groups = differences.groupBy("pivot").agg(F.count("*").alias("members"))
    usual = (each.groupBy("pivot", "shingle").agg(F.count("*").alias("uses")).join(groups, "pivot")
             .where("2 * uses > members").select("pivot", "shingle").checkpoint())
    agreed = each.join(usual, ["pivot", "shingle"], "left_semi").groupBy("pivot", "id").agg(F.count("*").alias("agreed"))
    away = (F.col("differs") - 2 * F.coalesce("agreed", F.lit(0))).alias("away")
    # The old pivot has no differences, so members are nearer to the middle when they agree with more than half of theirs.
    centres = (differences.join(agreed, ["pivot", "id"], "left").select("pivot", "id", away)
               .unionByName(groups.select("pivot", F.col("pivot").alias("id"), F.lit(0).cast("long").alias("away")))
               .groupBy("pivot").agg(F.min_by("id", F.struct("away", "id")).alias("centre")))
    rows = differences.select("pivot", "id").unionByName(groups.select("pivot", F.col("pivot").alias("id")))
    return rows.join(centres, "pivot").where("id <> centre").select(F.col("centre").alias("pivot"), "id").distinct().checkpoint()


def _pairs_by_difference(differences: DataFrame, percent: int, store: Callable) -> DataFrame:
    """Pairs (a, b) of members of one pivot that can be linked, other than through the pivot."""
    each = differences.select("pivot", "id", F.explode("shingles").alias("shingle"))
    common = each.groupBy("pivot", "shingle").agg(F.count("*").alias("uses")).where("uses > 1")
    # Differences that no other member has lead to nobody; they only take up the first places.
    shared = (each.join(common, ["pivot", "shingle"]).groupBy("pivot", "id").agg(F.sort_array(F.collect_list(F.struct("uses", "shingle"))).alias("shared")))
    alone = F.col("differs") - F.size("shared")
    rows = (differences.drop("shingles").join(shared, ["pivot", "id"]).withColumn("alone", alone)
            .select("pivot", "id", "size", "near", "differs", "kept", "alone", F.posexplode("shared.shingle").alias("place", "shingle"))
            .withColumn("position", F.col("alone") + F.col("place")).where("position < kept"))
    rows = store(rows, "difference-lists")
    x, y = rows.alias("x"), rows.alias("y")
    sizes = F.col("x.size") + F.col("y.size")
    # Twice the differences that both need in common, and twice what they can still have from this one on.
    needed = F.col("x.differs") + F.col("y.differs") - sizes * (100 - percent) / (100 + percent)
    left = 2 * F.least(F.col("x.differs") - F.col("x.position"), F.col("y.differs") - F.col("y.position"))
    return (x.join(y, (F.col("x.pivot") == F.col("y.pivot")) & (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.id") < F.col("y.id"))
                   & ~(F.col("x.near") & F.col("y.near")) & (left >= needed - 1e-6)
                   & (100 * F.least("x.size", "y.size") >= percent * F.greatest("x.size", "y.size")))
            .select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct())


def similar_texts(df: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, text_hash) for every row of ``df`` (doc_id long, text).

    Words are what stands between ASCII white space, with A-Z in lower case; a
    text with fewer than ``words`` words is one shingle. Texts link when their
    sets' Jaccard similarity is at least ``percent`` in a hundred, and
    component_id is the smallest doc_id reachable by links. Texts without words
    and rows without id link with nothing. Repeated rows stay, each judged by
    its own text; text_hash tells rows with the same id apart. Other columns are ignored.
    """
    spark = df.sparkSession
    share_package(spark)
    texts = df.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_hash"))
    with scratch_tables(spark) as store:
        return write_files(_classes(texts, words, percent, store), fresh_folder(spark, "text-classes"))


def _classes(texts: DataFrame, words: int, percent: int, store: Callable) -> DataFrame:
    """What ``similar_texts`` returns, read from tables kept by ``store``."""
    spark = texts.sparkSession
    cells = shingle_counts(texts, words)
    by_cell = spark.sparkContext.broadcast(RareFirst(cells))
    order = spark.sparkContext.broadcast(RareFirst(cells, *frequent_shingles(texts, words, percent, by_cell)))
    by_cell.destroy()
    rows = store(_rarest(texts, words, percent, order), "shingle-sets")
    order.destroy()
    # One row stands for all texts with the same set.
    sets = (rows.where("n_shingles > 0 and doc_id is not null").groupBy("set_key")
            .agg(F.min_by(F.struct("doc_id", "n_shingles", "rarest"), "doc_id").alias("row")).select("row.*"))
    uses = Window.partitionBy("shingle")
    entries = store(sets.select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("size"), F.posexplode("rarest").alias("position", "shingle"))
                    .withColumns({"uses": F.count("*").over(uses), "pivot": F.min(F.struct("size", "id")).over(uses)["id"]})
                    .where("uses > 1"), "shingle-lists")
    # A link shows in a long list, or in as many short ones as two similar sets have to share.
    short = _pairs_in_lists(entries.where(F.col("uses") <= SHORT_LIST), percent).checkpoint()
    members = entries.where((F.col("uses") > SHORT_LIST) & (F.col("id") != F.col("pivot"))).select("pivot", "id").distinct().checkpoint()
    ends = [short.select(F.explode(F.array("a", "b")).alias("id")), members.select(F.explode(F.array("pivot", "id")).alias("id"))]
    whole = _shingle_sets(ends[0].unionByName(ends[1]), texts, words, store)
    differences = _differences(_central_pivots(_differences(members, whole, percent, store)), whole, percent, store)
    pairs = short.unionByName(_pairs_by_difference(differences, percent, store)).distinct()
    links = (_linked(pairs, whole, percent)
             .unionByName(differences.where("near").select(F.col("pivot").alias("a"), F.col("id").alias("b")).distinct()))
    classes = connected_components(links)
    named = (rows.where("n_shingles > 0 and doc_id is not null").groupBy("set_key").agg(F.min("doc_id").alias("id"))
             .join(classes, "id", "left").select("set_key", F.coalesce("component", "id").alias("component_id")))
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return (rows.select("doc_id", "n_shingles", "set_key", "text_hash").join(named, "set_key", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), "text_hash"))


def _pairs_in_lists(entries: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) that stand together in as many lists as two similar sets have to."""
    x, y = entries.alias("x"), entries.alias("y")
    overlap = F.ceil((F.col("x.size") + F.col("y.size")) * percent / (100 + percent) - 1e-9)
    return (x.join(y, (F.col("x.shingle") == F.col("y.shingle"))
                   & ((F.col("x.size") < F.col("y.size")) | ((F.col("x.size") == F.col("y.size")) & (F.col("x.id") < F.col("y.id"))))
                   & (F.col("x.size") * 100 >= F.col("y.size") * percent)
                   # What can still be shared from here on; true for the first common shingles of similar sets.
                   & (F.least(F.col("x.size") - F.col("x.position"), F.col("y.size") - F.col("y.position")) + SHARED - 1 >= overlap))
            .groupBy(F.col("x.id").alias("a"), F.col("y.id").alias("b"))
            .agg((F.count("*") >= F.least(F.lit(SHARED), F.min(F.floor((F.col("y.size") * percent + 99) / 100)))).alias("enough"))
            .where("enough").select("a", "b"))


def similar_documents(spark, data_dir: str) -> DataFrame:
    """Classes of documents that share nine tenths of their three-word shingles."""
    return similar_texts(read_table(spark, data_dir, "documents"), words=3, percent=90).drop("text_hash")
