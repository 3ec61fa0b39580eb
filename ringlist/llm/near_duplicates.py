"""Near-duplicate documents through an LSH forest.

Documents are compared by their sets of word shingles. A MinHash signature is read in several
orders, one for each tree of the forest. In a tree, documents that share the first values of
its order form a region. Small regions compare all their members. In crowded ones, documents are
first compared with their neighbours, those with the longest common prefix of further values, and
with a few hubs, the members most alike to those around them: copies of one text often resemble
only their original, not each other.

That links most large groups at little cost, but not all that is alike. Crowded regions that still
hold several groups are therefore compared in full through their rare shingles. With the shingles
of all documents in one order, rare ones first, two documents that are alike enough must share one
near the beginning of both. A template that many documents have in common stands at their end.

Candidates that the signatures do not rule out are confirmed on the full shingle sets, unless
their documents are connected already, and confirmed links are closed to components. Texts with equal sets are one class from the start,
so any number of exact copies costs one comparison."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringlist.llm import texts
from ringlist.operators.graphs import components
from ringlist.sources.tables import read_table
from ringlist.sources.workspace import run_folder, stage

WORDS = 5             # words in a shingle
PERCENT = 75          # least similarity, in percent of the union
TREES = 20            # sorted orders
REGION_DEPTH = 3      # equal leading values that make a region
VALUES = 6            # signature values that a tree adds to the whole signature
SMALL = 8             # members of a region that are all compared with each other
NEAREST = 2           # neighbours on each side in a sorted order
HUBS = 8              # hubs of a crowded region
COUNTED = 20_000      # documents that tell which shingles are common
COMMON = 1_000_000    # most common shingles that are put last; all others count as equally rare
SLOTS = 1 << 25       # bits of the map of documents whose texts are compared
LEAST_ESTIMATE = 0.58  # agreement of signatures; 0.75 falls below it once in 100,000 pairs

_rng = np.random.default_rng(9241)
_FACTORS = _rng.integers(0, 1 << 63, TREES * VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_TERMS = _rng.integers(0, 1 << 63, TREES * VALUES, dtype=np.uint64)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each document, one after another, and their bounds.
    A document with fewer than ``size`` words has its whole sequence as one shingle."""
    data = texts.LOWER[data]
    starts, ends, first = texts.words(data, offsets)
    word = texts.mix(texts.Hasher(data).windows(starts, ends))
    weights = texts.powers(texts._BASE, size + 1)[1:]
    rolled = np.zeros(len(word), np.uint64)
    for k in range(size):
        rolled[: len(word) - k] += word[k:] * weights[k]
    found = []
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= size:
            found.append(np.unique(texts.mix(rolled[a : b - size + 1])))
        elif b > a:
            found.append(texts.mix(np.array([(word[a:b] * weights[: b - a]).sum(dtype=np.uint64)])))
        else:
            found.append(np.zeros(0, np.uint64))
    bounds = np.zeros(len(found) + 1, np.int64)
    np.cumsum([len(x) for x in found], out=bounds[1:])
    return np.concatenate(found) if found else np.zeros(0, np.uint64), bounds


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, offsets in texts.blocks(batch.column(1)):
            hashes, bounds = shingle_sets(data, offsets)
            n, (full, at) = len(offsets) - 1, texts.segments(bounds)
            ids = [np.zeros(n, np.uint64), np.zeros(n, np.uint64)]
            least = np.zeros((n, len(_FACTORS)), np.uint32)
            if len(full):
                ids[0][full] = np.add.reduceat(hashes, at)
                ids[1][full] = np.add.reduceat(texts.mix(hashes ^ np.uint64(0x5851F42D4C957F2D)), at)
                for k, (factor, term) in enumerate(zip(_FACTORS, _TERMS)):
                    least[full, k] = np.minimum.reduceat(hashes * factor + term, at) >> np.uint64(32)
            regions = np.zeros((n, TREES), np.uint64)
            for t in range(TREES):
                for k in range(REGION_DEPTH):
                    regions[:, t] = texts.mix(regions[:, t] + least[:, t * VALUES + k] + np.uint64(t + 1))
            sketch = np.ascontiguousarray(least.astype(np.uint8))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, n), pa.array(np.diff(bounds)),
                 pa.array(ids[0].view(np.int64)), pa.array(ids[1].view(np.int64)),
                 pa.ListArray.from_arrays(np.arange(0, n * TREES + 1, TREES, dtype=np.int32), pa.array(regions.ravel().view(np.int64))),
                 pa.array([x.tobytes() for x in sketch], pa.binary())],
                names=["doc_id", "n_shingles", "set_a", "set_b", "regions", "sketch"])


def _sketches(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), TREES * VALUES)


def _neighbours(reach: int) -> Callable:
    """Pairs at most ``reach`` places apart in one region of the sorted rows."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        region, doc, sketch = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, TREES * VALUES), np.uint8)
        for batch in batches:
            if not batch.num_rows:
                continue
            old = len(region)
            region = np.concatenate([region, batch.column(0).to_numpy()])
            doc = np.concatenate([doc, batch.column(1).to_numpy()])
            sketch = np.concatenate([sketch, _sketches(batch.column(2))])
            found = []
            for step in range(1, reach + 1):
                later = np.arange(max(old, step), len(region))
                later = later[region[later] == region[later - step]]
                alike = (sketch[later] == sketch[later - step]).mean(axis=1)
                near = alike >= LEAST_ESTIMATE - 0.08
                found.append((doc[later[near]], doc[later[near] - step], alike[near]))
            a, b, alike = (np.concatenate(x) for x in zip(*found))
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b)), pa.array(alike)], names=["a", "b", "alike"])
            region, doc, sketch = region[-reach:], doc[-reach:], sketch[-reach:]
    return compare


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of a document and a hub of which the sketches agree enough."""
    for batch in batches:
        if batch.num_rows:
            alike = (_sketches(batch.column(2)) == _sketches(batch.column(3))).mean(axis=1)
            near = np.flatnonzero(alike >= LEAST_ESTIMATE)
            a, b = batch.column(0).to_numpy()[near], batch.column(1).to_numpy()[near]
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b)), pa.array(alike[near]), pa.array(b)], names=["a", "b", "alike", "hub"])


def _sets(column: pa.Array) -> Iterator[np.ndarray]:
    for _, data, offsets in texts.blocks(column):
        hashes, bounds = shingle_sets(data, offsets)
        yield from (hashes[a:b] for a, b in zip(bounds[:-1], bounds[1:]))


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for i, (x, y) in enumerate(zip(_sets(batch.column(2)), _sets(batch.column(3)))):
            both = np.concatenate([x, y])
            both.sort()
            shared = int((both[1:] == both[:-1]).sum())
            if 100 * shared >= PERCENT * (len(both) - shared):
                keep.append(i)
        yield batch.select(["a", "b"]).take(pa.array(keep, pa.int64()))


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, data, offsets in texts.blocks(batch.column(0)):
            yield pa.RecordBatch.from_arrays([pa.array(shingle_sets(data, offsets)[0].view(np.int64))], names=["shingle"])


def _beginnings(common: Callable[[], tuple[np.ndarray, np.ndarray]]) -> Callable:
    """The first shingles of each document, from rare to common: as many as a longer document can
    have before the first that it shares with one alike. ``early``: so can a shorter document."""
    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, times = common()
        for batch in batches:
            for first, data, offsets in texts.blocks(batch.column(1)):
                hashes, bounds = shingle_sets(data, offsets)
                sizes = np.diff(bounds)
                row = np.repeat(np.arange(len(sizes)), sizes)
                at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                order = np.lexsort((hashes, np.where(known[at] == hashes, times[at], 0), row))
                place, size = np.arange(len(hashes)) - bounds[row], sizes[row]
                keep = np.flatnonzero(100 * (size - place) >= PERCENT * size)
                early = (100 + PERCENT) * (size - place) >= 2 * PERCENT * size
                ids, group = (batch.column(i).to_numpy()[first : first + len(sizes)] for i in (0, 2))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[order][keep].view(np.int64)), pa.array(ids[row[keep]]), pa.array(group[row[keep]]),
                     pa.array(size[keep]), pa.array(place[keep]), pa.array(early[keep])],
                    names=["shingle", "doc_id", "component", "size", "place", "early"])
    return begin


def remaining_pairs(docs: DataFrame, classes: DataFrame, members: DataFrame, group: DataFrame, folder: str) -> DataFrame:
    """Links (a, b) between documents of different components (node, component) that meet in
    a crowded region: all that reach the similarity and that the signatures do not rule out."""
    own = F.coalesce("component", "doc_id").alias("component")
    crowded = members.filter(F.col("crowd") > SMALL).select("region", "doc_id").join(group.withColumnRenamed("node", "doc_id"), "doc_id", "left").select("region", "doc_id", own)
    mixed = crowded.groupBy("region").agg(F.min("component").alias("least"), F.max("component").alias("most")).filter("least <> most").select("region")
    asked = stage(crowded.join(mixed, "region").select("doc_id", "component").distinct(), f"{folder}/crowded")
    n = asked.count()
    if not n:
        return docs.sparkSession.createDataFrame([], "a long, b long")
    held = stage(mostly_among(docs, asked).join(asked, "doc_id").dropDuplicates(["doc_id"]).select("doc_id", "text", "component"), f"{folder}/crowded-texts")

    # Any order finds all pairs; one that puts common shingles last finds few others.
    some = held.filter(F.pmod(F.xxhash64("doc_id"), F.lit(n)) < COUNTED).select("text").mapInArrow(_shingles, "shingle long")
    counts = some.groupBy("shingle").agg(F.count("*").alias("n")).filter("n > 1").orderBy(F.desc("n"), "shingle").limit(COMMON).toArrow()
    known, times = counts["shingle"].to_numpy().view(np.uint64), counts["n"].to_numpy()
    order = np.argsort(known)
    common = docs.sparkSession.sparkContext.broadcast((np.append(known[order], np.uint64(2**64 - 1)), np.append(times[order], 0)))
    rows = stage(held.select("doc_id", "text", "component").mapInArrow(
        _beginnings(lambda: common.value), "shingle long, doc_id long, component long, size long, place long, early boolean"), f"{folder}/beginnings")

    x, y = rows.filter("early").alias("x"), rows.alias("y")
    shared = F.expr(f"""x.shingle = y.shingle AND x.component <> y.component AND (x.size < y.size OR x.size = y.size AND x.doc_id < y.doc_id)
        AND {100 + PERCENT} * least(x.size - x.place, y.size - y.place) >= {PERCENT} * (x.size + y.size)""")
    pairs = x.join(y, shared).select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")).distinct()
    side = lambda name: classes.select(F.col("doc_id").alias(name), F.col("sketch").alias(f"sketch_{name}"))
    pairs = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "sketch_a", "sketch_b").mapInArrow(_alike, "a long, b long, alike double, hub long")
    return confirmed(stage(pairs.select("a", "b"), f"{folder}/remaining"), held)


def candidate_pairs(classes: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Pairs (a, b, alike, hub) of classes (doc_id, regions, sketch) that may reach the
    similarity, with the agreement of their signatures and which of the two is a hub, if any;
    and the members (region, doc_id, crowd) of all regions."""
    key = F.explode("regions").alias("region")
    crowd = classes.select(key).groupBy("region").agg(F.count("*").alias("crowd")).filter("crowd > 1")
    # A tree's own values come first in its order, then those of the trees after it.
    turned = F.expr(f"concat(substring(sketch, tree * {VALUES} + 1), substring(sketch, 1, tree * {VALUES}))")
    members = classes.select("doc_id", F.posexplode("regions").alias("tree", "region")).join(crowd, "region")
    members = members.join(classes.select("doc_id", "sketch"), "doc_id").select("region", "doc_id", "sketch", "crowd", turned.alias("order"))
    members = stage(members, f"{folder}/members")
    small = members.filter(F.col("crowd") <= SMALL).repartition("region").sortWithinPartitions("region")
    large = members.filter(F.col("crowd") > SMALL).repartitionByRange("region", "order", "doc_id").sortWithinPartitions("region", "order", "doc_id")
    compared = lambda rows, reach: rows.select("region", "doc_id", "sketch").mapInArrow(_neighbours(reach), "a long, b long, alike double")
    near = compared(small, SMALL - 1).union(compared(large, NEAREST))
    near = stage(near.groupBy("a", "b").agg(F.max("alike").alias("alike")), f"{folder}/near")

    central = (near.select(F.explode(F.array("a", "b")).alias("doc_id"), "alike")
               .groupBy("doc_id").agg(F.avg("alike").alias("central")))
    crowded = members.filter(F.col("crowd") > SMALL).select("region", "doc_id")
    hubs = (crowded.join(central, "doc_id")
            .groupBy("region", F.pmod(F.xxhash64("doc_id"), F.lit(HUBS)).alias("part"))
            .agg(F.max(F.struct("central", "doc_id")).alias("hub"))
            .groupBy("region").agg(F.collect_list("hub.doc_id").alias("hubs")))
    # The regions of a document mostly have the same hubs: each is compared once.
    starred = (crowded.join(hubs, "region").groupBy("doc_id").agg(F.array_distinct(F.flatten(F.collect_set("hubs"))).alias("hubs"))
               .join(classes.select("doc_id", "sketch"), "doc_id")
               .select("doc_id", F.explode(F.array_remove("hubs", F.col("doc_id"))).alias("hub"), "sketch")
               .join(classes.select(F.col("doc_id").alias("hub"), F.col("sketch").alias("hub_sketch")), "hub")
               .select("doc_id", "hub", "sketch", "hub_sketch").mapInArrow(_alike, "a long, b long, alike double, hub long"))
    pairs = (near.filter(F.col("alike") >= LEAST_ESTIMATE).unionByName(starred, allowMissingColumns=True)
             .groupBy("a", "b").agg(F.max("alike").alias("alike"), F.max("hub").alias("hub")))
    return pairs, members.select("region", "doc_id", "crowd")


def mostly_among(docs: DataFrame, asked: DataFrame) -> DataFrame:
    """The rows of ``docs`` with a doc_id in ``asked``, and a few others. A bit map of hashed ids
    keeps most other texts out of the shuffle of an exact join, which must follow. It has at
    most SLOTS bits (4 MB); with very many ids it fills up and lets more rows pass."""
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(SLOTS)).cast("long")
    place = F.bitmap_bit_position(slot)
    maps = asked.groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(F.bitmap_construct_agg(place).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.expr("shiftright(byte, bit) & 1") == 1
    return (docs.withColumn("bucket", F.bitmap_bucket_number(slot)).join(F.broadcast(maps), "bucket")
            .select(*docs.columns, byte.alias("byte"), (place % 8).cast("int").alias("bit")).filter(is_set).select(*docs.columns))


def confirmed(pairs: DataFrame, held: DataFrame) -> DataFrame:
    """The pairs (a, b) whose texts in ``held`` (doc_id, text) reach the similarity."""
    side = lambda name: held.select(F.col("doc_id").alias(name), F.col("text").alias(f"text_{name}"))
    return (pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b")
            .mapInArrow(_confirm, "a long, b long"))


def links(pairs: DataFrame, held: DataFrame, folder: str) -> DataFrame:
    """Confirmed pairs that connect all that any confirmed pair would.

    Each document is first compared with the most alike of its hubs, or of all its partners if
    it has no hub. That joins most groups, and of the other pairs only those between different
    components still need their texts."""
    ends = pairs.select("a", "b", "alike", "hub").union(pairs.select("b", "a", "alike", "hub"))
    to_hub = F.coalesce(F.col("hub") == F.col("b"), F.lit(False)).alias("to_hub")
    best = ends.groupBy("a").agg(F.max(F.struct(to_hub, "alike", "b")).alias("of")).select("a", "of.b")
    pair = [F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")]
    best = stage(best.groupBy(*pair).agg(F.min(F.struct("a", "b")).alias("of")).select("low", "high", "of.*"), f"{folder}/best")
    first = stage(confirmed(best.select("a", "b"), held), f"{folder}/first-links")

    group = components(first, f"{folder}/first")
    side = lambda name: group.select(F.col("node").alias(name), F.col("component").alias(f"of_{name}"))
    rest = (pairs.join(best.select(F.col("low").alias("a"), F.col("high").alias("b")), ["a", "b"], "left_anti")
            .join(side("a"), "a", "left").join(side("b"), "b", "left")
            .filter(F.coalesce("of_a", "a") != F.coalesce("of_b", "b")).select("a", "b"))
    return first.union(confirmed(stage(rest, f"{folder}/rest"), held))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, component_id and kept of every row of ``docs`` (doc_id, text).

    Two documents are linked if at least 75 % of the union of their sets of five-word shingles
    is shared; the component is the smallest doc_id reachable through links, and its document
    is the one kept. A null, empty or blank text has no shingles and is linked with nothing. A
    row without doc_id takes no part and is kept, with a null component. Repeated rows get
    equal answers. Other columns are ignored."""
    folder = run_folder(docs.sparkSession, "near-duplicates")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = stage(docs.mapInArrow(_sketch, "doc_id long, n_shingles long, set_a long, set_b long, regions array<long>, sketch binary"), f"{folder}/sketches")
    classes = stage(rows.filter("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_a", "set_b")
                    .agg(F.min(F.struct("doc_id", "regions", "sketch")).alias("of")).select("set_a", "set_b", "of.*"), f"{folder}/classes")
    pairs, members = candidate_pairs(classes, folder)
    pairs = stage(pairs, f"{folder}/pairs")

    asked = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    # Not a semi-join: Spark may move that below the bit map, and would then shuffle all texts.
    held = stage(mostly_among(docs, asked).join(asked, "doc_id").dropDuplicates(["doc_id"]), f"{folder}/texts")
    linked = stage(links(pairs, held, folder), f"{folder}/linked")
    found = components(linked, f"{folder}/second")
    more = stage(remaining_pairs(docs, classes, members, found, folder), f"{folder}/more-links")
    if not more.isEmpty():
        found = components(linked.union(more), f"{folder}/third")
    classes = (classes.select("set_a", "set_b", "doc_id").join(found, F.col("doc_id") == F.col("node"), "left")
               .select("set_a", "set_b", F.coalesce("component", "doc_id").alias("component")))
    blank = F.col("n_shingles") == 0
    return (rows.select("doc_id", "n_shingles", "set_a", "set_b").join(classes, ["set_a", "set_b"], "left")
            .select("doc_id", "n_shingles", F.when(blank | F.col("doc_id").isNull(), F.col("doc_id")).otherwise(F.col("component")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole table of documents."""
    return near_duplicate_groups(read_table(spark, base_dir, "documents"))
