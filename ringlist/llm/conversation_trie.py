"""The trie of conversation prefixes: which conversations begin alike, and what reading shared
turns once would save.

A node is a distinct sequence of first turns; its name is its smallest conversation. Names are found
by halving depths, as in a van Emde Boas layout. All depths are first cut in the middle: the turns up to
the cut are compared as a whole, and conversations that agree in them get a common name. That name
is the root of a lower tree of what follows, while the turns above the cut form an upper one. Both halves
are cut alike in the next step, all trees of a step at once, so the steps grow with the
logarithm of the longest conversation, and no task ever holds a tree or a conversation.

Totals then go upward. A conversation owns its turns from the first node that bears its name;
what it shares with a smaller one comes before. So the tokens that a subtree saves are what its members
don't own in it, and its leaves are the members that end alone: sums along each conversation, grafted
onto the nodes it passes."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ringlist.sources.tables import read_table
from ringlist.sources.workspace import run_folder, stage

STRETCH = 1 << 12   # turns of a conversation that one task puts in order
FAMILY = 20         # conversations that share the opening of the first of them
LONGEST_OPENING = 3
WORD = r"[^\x20\x09-\x0D]+"
NO_ENDS = hashlib.sha256(b"").hexdigest()


def running_sum(df: DataFrame, value: Column, stretch: Column, order: Sequence[Column], out: str) -> DataFrame:
    """The sum of ``value`` over a conversation's rows up to each row, by ``stretch`` and ``order``.
    Stretches are summed apart, so a very long conversation is spread over tasks."""
    df = df.withColumn("_stretch", stretch)
    within = Window.partitionBy("conv_id", "_stretch").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    summed = df.withColumn(out, F.sum(value).over(within))
    earlier = Window.partitionBy("conv_id").orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    before = (df.groupBy("conv_id", "_stretch").agg(F.sum(value).alias("_sum"))
              .withColumn("_before", F.sum("_sum").over(earlier)).filter("_before <> 0").drop("_sum"))
    joined = summed.join(before, ["conv_id", "_stretch"], "left")
    return joined.withColumn(out, F.col(out) + F.coalesce("_before", F.lit(0))).drop("_stretch", "_before")


def ordered_turns(conversations: DataFrame, folder: str) -> DataFrame:
    """Turns with their place in the conversation: conv_id, at (from 1), print (a hash of role and text)
    and words (of the text)."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = stage(conversations.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.coalesce(F.col("turn").cast("long"), F.lit(-(1 << 62))).alias("turn"),
        F.unhex(F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text))).alias("print"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words")), f"{folder}/turns")
    return running_sum(turns, F.lit(1).cast("long"), F.floor(F.col("turn") / STRETCH), [F.col("turn"), F.col("print")], "at").drop("turn")


def with_shared_openings(turns: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Conversations that begin with the opening of the first one of their family: of conversation c,
    the first crc32(c) % 4 turns are replaced by as many of conversation c - c % 20. Returns the turns,
    and all conversations, with turns or not."""
    turns = stage(turns, f"{folder}/own")
    heads = turns.filter((F.col("conv_id") % FAMILY == 0) & (F.col("at") <= LONGEST_OPENING)).withColumnRenamed("conv_id", "head")
    known = turns.filter("at = 1").select("conv_id", (F.col("conv_id") - F.col("conv_id") % FAMILY).alias("head"),
                                          F.pmod(F.crc32(F.col("conv_id").cast("string").cast("binary")), F.lit(LONGEST_OPENING + 1)).alias("opening"))
    lent = known.join(heads, "head").filter("at <= opening").select("conv_id", "at", "print", "words")
    size = heads.groupBy("head").agg(F.max("at").alias("size"))
    known = stage(known.join(size, "head", "left").select(
        "conv_id", "opening", (F.col("opening") - F.least("opening", F.coalesce("size", F.lit(0)))).alias("missing")), f"{folder}/known")
    own = turns.join(known.filter("opening > 0"), "conv_id", "left").filter("opening IS NULL OR at > opening").select(
        "conv_id", (F.col("at") - F.coalesce("missing", F.lit(0))).alias("at"), "print", "words")
    return stage(lent.unionByName(own), f"{folder}/rebuilt"), known.select("conv_id")


def prefix_names(turns: DataFrame, folder: str) -> DataFrame:
    """The node of every conversation at every depth from 1: conv_id, depth, name (the smallest
    conversation with the same turns so far) and words (of the last of them).

    A depth d is cut in exactly one step, that of the largest power of two that divides it: the turns
    compared there are the last ``d & -d`` ones, below the node already named at depth ``d - (d & -d)``."""
    lengths = turns.groupBy("conv_id").agg(F.max("at").alias("length"))
    steps = int(turns.agg(F.max("at")).first()[0] or 0).bit_length()
    if not steps:
        return turns.select("conv_id", F.col("at").alias("depth"), F.col("conv_id").alias("name"), "words")
    # Each turn takes part in the cuts below it whose stretch begins before it; hashes of turns and
    # places are combined without order, in two halves that make 128 bits.
    halves = turns.join(lengths, "conv_id").withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(steps - 1)))).select(
        "conv_id", "at", "print", "words", "length", "step", F.expr("shiftright(at - 1, step)").alias("stretch")).filter("stretch % 2 = 0").select(
        "conv_id", "at", "print", "words", "length", F.expr("shiftleft(stretch + 1, step)").alias("depth"),
        F.expr("at - 1 - shiftleft(stretch, step)").alias("place")).filter("depth <= length")
    cuts = stage(halves.groupBy("conv_id", "depth").agg(
        F.bit_xor(F.xxhash64("print", "place")).alias("a"), F.bit_xor(F.xxhash64("place", "print")).alias("b"),
        F.max(F.when(F.col("at") == F.col("depth"), F.col("words"))).alias("words")), f"{folder}/cuts")
    named = None
    for step in reversed(range(steps)):
        half = 1 << step
        here = cuts.filter(F.col("depth").bitwiseAND(2 * half - 1) == half)
        if named is None:
            here = here.withColumn("root", F.lit(0).cast("long"))
        else:
            above = named.select("conv_id", (F.col("depth") + half).alias("depth"), F.col("name").alias("root"))
            here = here.join(above, ["conv_id", "depth"], "left").withColumn("root", F.coalesce("root", F.lit(0)))
        same = ["depth", "root", "a", "b"]
        shared = here.groupBy(*same).agg(F.min("conv_id").alias("name"), F.count("*").alias("members")).filter("members > 1").drop("members")
        part = stage(here.join(shared, same, "left").select("conv_id", "depth", F.coalesce("name", "conv_id").alias("name"), "words"), f"{folder}/named-{step}")
        named = part if named is None else named.unionByName(part)
    return named


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A hash of the conversations that end at each node, from rows sorted by depth, name and conversation."""
    node, state = None, None
    for batch in batches:
        depth, name, ends = (c.to_numpy() for c in batch.columns)
        bounds = np.flatnonzero(np.diff(depth, prepend=depth[:1] - 1) | np.diff(name, prepend=name[:1])).tolist()
        done = []
        for at, end in zip(bounds, [*bounds[1:], len(depth)]):
            ids = ",".join(map(str, ends[at:end].tolist())).encode()
            if (depth[at], name[at]) == node:
                state.update(b"," + ids)
                continue
            if node is not None:
                done.append((*node, state.hexdigest()))
            node, state = (depth[at], name[at]), hashlib.sha256(ids)
        if done:
            yield _digests(done)
    if node is not None:
        yield _digests([(*node, state.hexdigest())])


def _digests(rows: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.string()))],
                                      names=["depth", "conv_id", "ends_sha256"])


def trie_nodes(turns: DataFrame, known: DataFrame, folder: str) -> DataFrame:
    """The trie of ``turns`` (conv_id, at, print, words) under a root that all ``known``
    conversations share; see :func:`conversation_trie` for the columns."""
    first = known.agg(F.min("conv_id")).first()[0]
    root = known.select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(first).cast("long").alias("name"), F.lit(0).cast("long").alias("words"))
    names = prefix_names(turns, folder).unionByName(root)
    owned = F.col("conv_id") == F.col("name")
    # Of each conversation: its length, the first depth it owns, and the node above that.
    facts = stage(names.groupBy("conv_id").agg(
        F.max("depth").alias("length"), F.min(F.when(owned, F.col("depth"))).alias("own"),
        F.max(F.when(~owned, F.struct("depth", "name")))["name"].alias("above")), f"{folder}/facts")
    shared = names.filter(~owned).join(facts, "conv_id")
    passed = shared.filter("depth < length").select(F.col("depth").alias("length"), F.col("name").alias("conv_id")).distinct().withColumn("passed", F.lit(True))
    ends = facts.join(passed, ["conv_id", "length"], "left").select(
        "conv_id", "length", "own", "above", F.when(F.col("own").isNotNull() & F.col("passed").isNull(), 1).otherwise(0).alias("leaf"))
    saving = running_sum(names.filter(~owned), F.col("words"), -F.floor(F.col("depth") / STRETCH), [F.desc("depth")], "saved").select("conv_id", "depth", "name", "saved")
    rows = stage(saving.unionByName(names.filter(owned).select("conv_id", "depth", "name", F.lit(0).cast("long").alias("saved"))).join(ends, "conv_id"), f"{folder}/rows")
    nodes = rows.groupBy("depth", F.col("name").alias("conv_id")).agg(
        F.max(F.when(owned, F.when(F.col("depth") == F.col("own"), F.col("above")).otherwise(F.col("conv_id")))).alias("parent_conv_id"),
        F.count("*").alias("n_convs"), F.count_if((F.col("own") <= F.col("depth") + 1) & (F.col("depth") < F.col("length"))).alias("n_children"),
        F.sum("leaf").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    # One node's hash is a chain over all that end there, so it stays in one task, which reads them as a stream.
    digests = rows.filter("depth = length").select("depth", "name", "conv_id").repartition("depth", "name").sortWithinPartitions(
        "depth", "name", "conv_id").mapInArrow(_hashed, "depth long, conv_id long, ends_sha256 string")
    return nodes.join(digests, ["depth", "conv_id"], "left").select(
        "conv_id", "depth", F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
        "saved_tokens", F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"))


def conversation_trie(conversations: DataFrame, shared_openings: bool = False) -> DataFrame:
    """The prefix trie of ``conversations`` (conv_id, turn, role, text), one row for each node: conv_id
    (the smallest conversation that begins so), depth, parent_conv_id (null for the root), n_convs,
    n_children, n_leaves (of its subtree), saved_tokens (words of the subtree that need not be read again),
    ends_sha256 (of the conversations that end there, ascending, joined by commas).

    With ``shared_openings``, conversations first get common openings (:func:`with_shared_openings`).
    Turns go by number, null first, equal ones by a hash of role and text; repeated turns stay. Null
    roles and texts are empty; rows without conv_id are left out. Other columns are ignored. An empty
    table gives no rows."""
    folder = run_folder(conversations.sparkSession, "trie")
    turns = ordered_turns(conversations, folder)
    if shared_openings:
        turns, known = with_shared_openings(turns, folder)
    else:
        turns = stage(turns, f"{folder}/own")
        known = turns.filter("at = 1").select("conv_id")
    return trie_nodes(turns, known, folder)


def shared_prefixes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The prefix trie of all conversations, with the openings that families share."""
    return conversation_trie(read_table(spark, base_dir, "conversations"), shared_openings=True)
