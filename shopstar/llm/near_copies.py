"""Groups of near-copies by the weighted similarity of their word shingles.

Equal texts are one text from the start. Each distinct text gets improved consistent weighted samples of its TF-IDF
shingles; texts that agree in a whole band of samples become candidates, and the exact weighted Jaccard similarity
decides. Linked texts form classes. Candidates meet in blocks of bounded size, and only texts that are not yet in one
class are compared, so that a large group of copies costs little and no link between two classes is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.llm.common import Lean, start, stash
from shopstar.llm.shingles import mix, shingles, steps
from shopstar.sources.tables import read_table

#: Bands and samples in each: two texts of similarity 0.8 meet with probability 0.995.
BANDS, ROWS = 10, 4
#: A shingle is common from this share of documents on; fewer than (shingles of a document / SHARE) can be.
SHARE = 0.001
#: Weight of a shingle that every document has; rare ones weigh 1. The range is narrow on purpose: the shingles of a
#: large group of near-copies are frequent because of the group, and must still outweigh its members' differences.
COMMON_WEIGHT = 0.9
#: Texts of a band, and their shingles, that meet in one block; texts that all blocks of a larger band share.
TOGETHER, SHINGLES_TOGETHER, SHARED = 1024, 1 << 22, 16
#: Bits of the filter that finds the candidates among all texts. With very many candidates it lets more others through,
#: which costs time only.
FILTER_BITS = 1 << 25

_WEIGHT_BITS = np.uint64(24)
_SLOTS = 20  # bits of the table of samples
_STEPS = np.random.default_rng(11).integers(1, 2**63, BANDS * ROWS, np.uint64) * np.uint64(2) + np.uint64(1)
_table: list[np.ndarray] = []


def _uniform(slot: np.ndarray, salt: int) -> np.ndarray:
    return ((mix(slot * np.uint64(_STEPS[salt]) + np.uint64(salt + 1)) >> np.uint64(11)) + 0.5) / 2.0**53


def _sample(slot: np.ndarray, log_weight) -> np.ndarray:
    """Logarithm of the consistent weighted sample of a slot: the least one in a text is its sample."""
    r = -np.log(_uniform(slot, 0) * _uniform(slot, 1))
    c = -np.log(_uniform(slot, 2) * _uniform(slot, 3))
    beta = _uniform(slot, 4)
    return np.log(c) - r * (np.floor(log_weight / r + beta) - beta) - r


def _unit_samples() -> np.ndarray:
    """Samples at weight 1, which most shingles have."""
    if not _table:
        parts = np.split(np.arange(1 << _SLOTS, dtype=np.uint64), 64)
        _table.append(np.concatenate([_sample(p, 0.0) for p in parts]))
    return _table[0]


class Weights:
    """Sublinear term frequency times damped inverse document frequency."""

    def __init__(self, common: np.ndarray, shares: np.ndarray):
        order = np.argsort(common)
        self.common = np.append(common[order], np.uint64(2**64 - 1))
        rarity = np.log(np.clip(shares[order], SHARE, 1)) / np.log(SHARE)
        self.weight = np.append(COMMON_WEIGHT + (1 - COMMON_WEIGHT) * rarity, 1.0)

    def of(self, shingle: np.ndarray, count: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.common, shingle)
        rare = np.where(self.common[at] == shingle, self.weight[at], 1.0)
        return np.where(count == 1, rare, rare * (1 + np.log(count)))


def _frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow map: shingles that a large enough share of this partition's texts has, and the number of texts.

    What is common overall is common in at least one partition, so nothing common is missed; a partition that does
    not report a shingle has it in less than ``SHARE`` of its texts.
    """
    texts, found, counts, limit = 0, np.zeros(0, np.uint64), np.zeros(0, np.int64), 1 << 22

    def settle(pending: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        keys = np.concatenate([found, *pending])
        weights = np.concatenate([counts, np.ones(len(keys) - len(found), np.int64)])
        order = np.argsort(keys)
        keys, weights = keys[order], weights[order]
        at = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
        sums = np.add.reduceat(weights, at) if len(at) else weights
        kept = sums > texts * SHARE / 2
        return keys[at][kept], sums[kept]

    pending, size = [], 0
    for batch in batches:
        for _, part in steps(batch.column("text")):
            texts += len(part)
            pending.append(shingles(part).shingle)
            size += len(pending[-1])
            if size > limit:
                found, counts = settle(pending)
                pending, size = [], 0
    found, counts = settle(pending)
    kept = counts >= max(2, texts * SHARE)
    yield pa.RecordBatch.from_arrays([pa.array(np.append(found[kept].view(np.int64), 0)),
                                      pa.array(np.append(counts[kept], 0)),
                                      pa.array(np.append(np.zeros(kept.sum(), np.int64), texts))],
                                     names=["shingle", "docs", "texts"])


def common_shingles(texts: DataFrame) -> Weights:
    """Weights from the document frequencies over all texts."""
    counted = stash(texts.select("text").mapInArrow(Lean(_frequent), "shingle long, docs long, texts long"), "frequencies")
    total = counted.agg(F.sum("texts")).first()[0] or 0
    common = (counted.where("docs > 0").groupBy("shingle").agg(F.sum("docs").alias("docs"))
              .where(F.col("docs") >= max(2, total * SHARE)).toArrow())  # bounded by SHARE
    return Weights(common.column("shingle").to_numpy().view(np.uint64),
                   common.column("docs").to_numpy() / max(total, 1))


class _Sign:
    """Arrow map from (node, doc_id, text) to the text's bands."""

    def __init__(self, weights):
        self.weights = weights

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, unit = self.weights.value, _unit_samples()
        shift, kind = np.uint64(64 - _SLOTS), pa.list_(pa.int64())
        for batch in batches:
            for at, part in steps(batch.column("text")):
                text, shingle, count = shingles(part)
                weight = weights.of(shingle, count)
                other = np.flatnonzero(weight != 1)
                logs = np.log(weight[other])
                firsts = np.flatnonzero(np.append(True, text[1:] != text[:-1])) if len(text) else text
                bands = np.zeros((len(firsts), BANDS), np.uint64)
                for k in range(BANDS * ROWS if len(text) else 0):
                    slot = (shingle * _STEPS[k]) >> shift
                    sample = unit[slot]
                    sample[other] = _sample(slot[other], logs)
                    least = np.minimum.reduceat(sample, firsts).view(np.uint64)
                    bands[:, k // ROWS] = mix(bands[:, k // ROWS] * np.uint64(31) + least + np.uint64(k))
                keys: list = [[]] * len(part)
                for row, t in zip(bands.view(np.int64).tolist(), text[firsts].tolist()):
                    keys[t] = row
                yield pa.RecordBatch.from_arrays(
                    [batch.column("node").slice(at, len(part)), batch.column("doc_id").slice(at, len(part)),
                     pa.array(keys, kind)], names=["node", "doc_id", "bands"])


class _Pack:
    """Arrow map from (node, text) to the text's weighted shingles in ascending order, and their number ``n``.

    Each is one number: 40 bits of the shingle, then its weight in units of 1 / 65,536.
    """

    def __init__(self, weights):
        self.weights = weights

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, part in steps(batch.column("text")):
                text, shingle, count = shingles(part)
                weight = np.rint(self.weights.value.of(shingle, count) * 65536).astype(np.uint64)
                packed = (shingle >> _WEIGHT_BITS << _WEIGHT_BITS) | weight
                ends = np.searchsorted(text, np.arange(len(part) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("node").slice(at, len(part)), pa.array(np.diff(ends)),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(packed.view(np.int64)))],
                    names=["node", "n", "packed"])


class _Link:
    """Arrow map from texts in order of their ``block`` to links between texts of one block.

    Each text with ``asks`` leads once and is compared with those that are not yet in its class. So a block of copies
    costs little more than one comparison a text, whoever leads first.
    """

    def __init__(self, threshold: float):
        self.threshold = threshold

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            blocks = batch.column("block").to_numpy()
            cuts = [0, *(np.flatnonzero(blocks[1:] != blocks[:-1]) + 1).tolist(), len(blocks)]
            links = []
            for at, until in zip(cuts, cuts[1:]):
                if held and until > at and held[-1].column("block")[0].as_py() != blocks[at]:
                    links += self._links(held)
                    held = []
                if until > at:
                    held.append(batch.slice(at, until - at))
            yield self._batch(links)
        yield self._batch(self._links(held) if held else [])

    @staticmethod
    def _batch(links: list[np.ndarray]) -> pa.RecordBatch:
        pairs = np.concatenate([np.zeros((0, 2), np.int64), *links])
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["node", "lead"])

    def _links(self, held: list[pa.RecordBatch]) -> list[np.ndarray]:
        block = pa.Table.from_batches(held).combine_chunks()
        node, asks = block.column("node").to_numpy(), block.column("asks").to_numpy()
        class_of = block.column("root").to_numpy().copy()
        lists = block.column("packed").chunk(0)
        ends = lists.offsets.to_numpy().astype(np.int64)
        packed = lists.values.to_numpy()[ends[0]:ends[-1]].view(np.uint64)
        ends = ends - ends[0]
        shingle = packed >> _WEIGHT_BITS
        weight = (packed & np.uint64((1 << int(_WEIGHT_BITS)) - 1)).astype(np.float64)
        sizes = np.diff(ends)
        whole = np.bincount(np.repeat(np.arange(len(node)), sizes), weight, len(node))
        waiting, links = np.ones(len(node), bool), []
        for lead in np.flatnonzero(asks):
            waiting[lead] = False
            # Texts of too different a weight cannot be alike enough.
            near = (whole >= self.threshold * whole[lead]) & (self.threshold * whole <= whole[lead])
            others = np.flatnonzero(waiting & near & (class_of != class_of[lead]))
            if not len(others):
                continue
            row = np.repeat(np.arange(len(others)), sizes[others])
            at = np.arange(len(row)) + (ends[others] - (np.cumsum(sizes[others]) - sizes[others]))[row]
            own, own_weight = shingle[ends[lead]:ends[lead + 1]], weight[ends[lead]:ends[lead + 1]]
            place = np.minimum(np.searchsorted(own, shingle[at]), len(own) - 1)
            hit = own[place] == shingle[at]
            shared = np.bincount(row[hit], np.minimum(weight[at[hit]], own_weight[place[hit]]), len(others))
            alike = others[shared >= self.threshold * (whole[lead] + whole[others] - shared)]
            if len(alike):
                links.append(np.column_stack([node[alike], np.full(len(alike), node[lead])]))
                class_of[np.isin(class_of, class_of[alike])] = class_of[lead]
        return links


def _candidates(signed: DataFrame) -> DataFrame:
    """``key, node``: the bands that several distinct texts share. Of bands with the same texts one is kept."""
    bands = signed.select("node", F.posexplode("bands").alias("band", "found")).select(
        "node", F.xxhash64("band", "found").alias("key"))
    sets = bands.groupBy("key").agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("node")).alias("a"),
                                    F.bit_xor(F.xxhash64("node", F.lit(1))).alias("b")).where("size > 1")
    kept = sets.groupBy("size", "a", "b").agg(F.min("key").alias("key")).select("key")
    return stash(bands.join(kept, "key"), "bands")


def _pick(node, doc_id) -> F.Column:
    """One number for the rows that have both the text and the id; a null id counts as one."""
    return F.xxhash64(node, doc_id)


def _likely(rows: DataFrame, picks: DataFrame) -> DataFrame:
    """The rows whose ``pick`` is in ``picks``, and a few others.

    The rows stay where they are: only a bit for each pick is sent to them, in a table of bounded size.
    """
    slots = picks.select(F.pmod("pick", F.lit(FILTER_BITS)).alias("slot"))
    words = slots.groupBy(F.shiftright("slot", 6).alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, int(slot % 64)))").alias("bits"))
    slot = F.pmod("pick", F.lit(FILTER_BITS))
    return (rows.withColumn("word", F.shiftright(slot, 6)).join(F.broadcast(words), "word")
            .where(F.getbit("bits", (slot % 64).cast("int")) == 1).select(rows.columns))


def _every(count) -> F.Column:
    return F.sequence(F.lit(0), F.col(count) - 1)


def similar_pairs(texts: DataFrame, signed: DataFrame, weights, threshold: float) -> DataFrame:
    """``node, root``: the classes of near-copies among distinct texts; texts without a near-copy are left out.

    Texts of a band meet in blocks of bounded size. The blocks of a large band share a few texts, by which the parts
    of one class find together. Whoever is not in a large band's main class then meets all of its blocks, so no two
    texts of a band stay in different classes unless they were compared.
    """
    members = _candidates(signed)
    pick = _pick("node", "doc_id").alias("pick")
    wanted = stash(members.select("node").distinct().join(signed, "node").select(pick), "wanted")
    # Most texts have no near-copy, so they are passed over where they lie instead of being sent to a join.
    packed = stash(_likely(texts.select("node", "text", pick), wanted).select("node", "text")
                   .mapInArrow(Lean(_Pack(weights)), "node long, n int, packed array<long>"), "candidates")
    sized = members.join(packed.select("node", "n").distinct(), "node")
    bands = sized.groupBy("key").agg(F.count("*").alias("size"), F.greatest(
        F.ceil(F.count("*") / TOGETHER), F.ceil(F.sum("n") / SHINGLES_TOGETHER)).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("node", "key"), "parts").cast("int")
    shared = F.pmod(F.xxhash64("node"), "size") < SHARED
    placed = stash(members.join(bands, "key").withColumn("part", own).withColumn("shared", shared), "bands")

    def linked(rows: DataFrame) -> DataFrame:
        """Links within the blocks of ``rows`` (``block, node, root, asks``)."""
        once = packed.select("node", "packed").dropDuplicates(["node"])  # repeated rows
        found = rows.join(once, "node").repartition("block").sortWithinPartitions("block")
        return stash(found.mapInArrow(Lean(_Link(threshold)), "node long, lead long"), "links")

    links = linked(placed.select(
        "key", "node", F.explode(F.when(F.col("shared"), _every("parts")).otherwise(F.array("part"))).alias("part"))
        .select(F.xxhash64("key", "part").alias("block"), "node", F.col("node").alias("root"), F.lit(True).alias("asks")))
    roots = components(links)
    large = stash(placed.where("parts > 1").join(roots, "node", "left").select(
        "key", "node", "part", "parts", F.coalesce("root", "node").alias("root")), "bands")
    main = large.groupBy("key", "root").count().groupBy("key").agg(F.max_by("root", "count").alias("main"))
    apart = stash(large.join(main, "key").where("root <> main").drop("main"), "apart")
    if apart.isEmpty():
        return roots
    groups = apart.groupBy("key").agg(F.ceil(F.count("*") / TOGETHER).cast("int").alias("groups"))
    asking = apart.join(groups, "key").select(
        "key", "node", "root", F.pmod(F.xxhash64("node"), "groups").cast("int").alias("group"),
        F.explode(F.array_except(_every("parts"), F.array("part"))).alias("part"), F.lit(True).alias("asks"))
    asked = large.join(groups, "key").select("key", "node", "root", F.explode(_every("groups")).alias("group"), "part",
                                             F.lit(False).alias("asks"))
    more = linked(asking.unionByName(asked).select(F.xxhash64("key", "part", "group").alias("block"), "node", "root",
                                                   "asks"))
    return roots if more.isEmpty() else components(links.unionByName(more))


def components(links: DataFrame) -> DataFrame:
    """``node, root``: the least node that each linked node is connected to.

    Every node takes the least root among its neighbours and then that root's own root, until nothing changes.
    """
    edges = stash(links.select("node", F.col("lead").alias("other")).union(links.select("lead", "node")).distinct(),
                  "edges")
    roots = stash(edges.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("root")), "roots")
    while True:
        near = edges.join(roots.select(F.col("node").alias("other"), "root"), "other").groupBy("node").agg(
            F.min("root").alias("near"))
        lower = roots.join(near, "node").select("node", F.col("root").alias("old"),
                                                F.least("root", "near").alias("root"))
        jump = roots.select(F.col("node").alias("root"), F.col("root").alias("further"))
        moved = stash(lower.join(jump, "root", "left").select(
            "node", "old", F.least("root", "further").alias("root")), "roots")
        roots = moved.select("node", "root")
        if moved.where("root <> old").isEmpty():
            return roots


def _text_key(text) -> F.Column:
    """One number for each distinct text; a null text is an empty one."""
    return F.xxhash64(F.sha2(F.coalesce(text, F.lit("")), 256))


def _classified(docs: DataFrame, threshold: float) -> DataFrame:
    """``doc_id, node, root, class_id`` for every row of ``docs``; ``root`` names the class, never null."""
    spark = docs.sparkSession
    start(spark)
    texts = docs.select(_text_key(F.col("text")).alias("node"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    weights = spark.sparkContext.broadcast(common_shingles(texts))
    rows = stash(texts.mapInArrow(Lean(_Sign(weights)), "node long, doc_id long, bands array<long>"), "signatures")
    signed = stash(rows.groupBy("node").agg(F.min_by("bands", "doc_id").alias("found"), F.first("bands").alias("any"),
                                            F.min("doc_id").alias("doc_id"))
                   .select("node", "doc_id", F.coalesce("found", "any").alias("bands")), "signatures")
    roots = similar_pairs(texts, signed, weights, threshold)
    linked = stash(roots.join(signed.select("node", "doc_id"), "node"), "classes")
    least = linked.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    named = linked.join(least, "root").select("node", "root", "class_id", F.lit(True).alias("linked"))
    found = signed.select("node", F.col("doc_id").alias("least")).join(named, "node", "left").select(
        "node", F.coalesce("root", "node").alias("root"),
        F.when(F.col("linked"), F.col("class_id")).otherwise(F.col("least")).alias("class_id"))
    return rows.select("node", "doc_id").join(found, "node")


def near_copy_classes(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``doc_id, class_id, text_key`` for every row of ``docs``.

    ``class_id`` is the least ``doc_id`` of the class. Equal texts share a class whatever their length; a null text is
    empty. Texts without words are like equal ones only. Rows with null ids belong to the class of their text, and a class of null ids only has a null ``class_id``.
    Only ``doc_id`` and ``text`` are read. An empty table gives an empty result.
    """
    return _classified(docs, threshold).select("doc_id", "class_id", F.col("node").alias("text_key"))


def one_of_each_class(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """One row of ``docs`` for each class of near-copies, with all its columns.

    It is the row with the least ``doc_id``; null ids come last, and a class of null ids only keeps a row too. Different
    texts under one id are judged each by itself.
    """
    kept = _classified(docs, threshold).groupBy("root").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("late"), "doc_id", "node")).alias("least")).select(
        _pick("least.node", "least.doc_id").alias("pick"), "root", "least.doc_id", "least.node")
    # Packed, so that no column of docs can clash with those of the classes.
    rows = docs.select(F.struct(*docs.columns).alias("row")).withColumn("text_key", _text_key(F.col("row.text")))
    same = F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("text_key") == F.col("node"))
    # Joined and grouped by one number, so that whole rows are sent once. Text and id decide inside the group.
    return (rows.withColumn("pick", _pick("text_key", "row.doc_id")).join(kept, "pick").groupBy("pick", "root")
            .agg(F.first(F.when(same, F.col("row")), ignorenulls=True).alias("row")).select("row.*"))


def group_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's class of near-copies."""
    return near_copy_classes(read_table(spark, data_dir, "documents"))
