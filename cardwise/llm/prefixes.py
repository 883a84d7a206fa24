"""The trie of conversation beginnings, found from its leaves upwards.

Conversations that start with the same turns can share what a model computes
for them. A node of the trie is a distinct sequence of first turns. Starting
with the longest conversations, each step joins the conversations that end at
some depths with the nodes left over from below them, takes off one turn after
the other, and groups equal sequences. So each node's figures are complete when
it is found, and a step moves nodes, not texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwise.session import materialize, scratch_path

#: A turn's key: 16 bytes of digest and 4 bytes with the number of words in its text.
DIGEST_BYTES, TURN_BYTES = 16, 20
#: Turns taken off in one step. A step is a job, so that a very long conversation takes few of them.
TURNS_AT_ONCE = 32
#: Nodes with more than this share of all nodes as children are few, and are sent to all tasks.
WIDE_SHARE = 1 / 1000


def _turn_key(role: Column, text: Column) -> Column:
    """A turn as 40 hexadecimal digits."""
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    return F.concat(F.md5(F.concat(F.md5(role.cast("binary")), text).cast("binary")), F.lpad(F.hex(words), 8, "0"))


def conversation_paths(rows: DataFrame) -> DataFrame:
    """(conv_id, path): each conversation's turns as one string of ``TURN_BYTES`` bytes a turn.

    Turns are ordered by number, then role and text; those without a number
    come first. NULL roles and texts are empty. Rows without ``conv_id`` belong
    to no conversation. Repeated rows are repeated turns. Other columns are
    ignored.
    """
    part = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    turns = F.sort_array(F.collect_list(F.struct("turn", part("role"), part("text"))))
    keys = F.transform(turns, lambda t: _turn_key(t["role"], t["text"]))
    return (rows.where(F.col("conv_id").isNotNull()).groupBy("conv_id")
            .agg(F.unhex(F.array_join(keys, "")).alias("path")))


def first_turns(path: Column, n: Column | int) -> Column:
    """The path's first ``n`` turns, or all if it has fewer."""
    return F.substring(path, F.lit(1), F.lit(n) * TURN_BYTES)


def later_turns(path: Column, n: Column) -> Column:
    """The path without its first ``n`` turns."""
    return F.substring(path, n * TURN_BYTES + 1, F.length(path))


def _digest_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per path from its parts, which arrive in order; only a digest is held, never all members."""
    names = ["path", "conv_id", "n_convs", "ends_sha256"]
    kinds = [pa.binary(), pa.int64(), pa.int64(), pa.string()]
    at, first, total, digest = None, 0, 0, hashlib.sha256()
    for batch in batches:
        done = []
        for path, conv_id, n, members in zip(*(batch[c].to_pylist() for c in ("path", "conv_id", "n_convs", "members"))):
            if path == at:
                digest.update(b",")
                total += n
            else:
                if at is not None:
                    done.append((at, first, total, digest.hexdigest()))
                at, first, total, digest = path, conv_id, n, hashlib.sha256()
            digest.update(members.encode())
        yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in done], kind) for k, kind in enumerate(kinds)], names)
    if at is not None:
        yield pa.RecordBatch.from_arrays([pa.array([x], k) for x, k in zip((at, first, total, digest.hexdigest()), kinds)], names)


def _distinct_paths(paths: DataFrame) -> DataFrame:
    """Each whole path once: smallest conversation, number and digest of conversations, and depth.

    Conversations are first cut into ranges of ids, so that the members of a
    path that very many share are put together by many tasks. The digest is
    over all of them in order, so a last task reads these parts, one a range.
    """
    ranges = paths.repartitionByRange("conv_id").withColumn("range", F.spark_partition_id())
    parts = ranges.groupBy("path", "range").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
        F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("members"))
    found = parts.repartition("path").sortWithinPartitions("path", "range").mapInArrow(
        _digest_members, "path binary, conv_id long, n_convs long, ends_sha256 string")
    return found.withColumn("depth", F.expr(f"length(path) div {TURN_BYTES}").cast("long"))


def prefix_trie(paths: DataFrame) -> DataFrame:
    """Every distinct sequence of first turns among ``paths`` (conv_id, path).

    Per node: ``path``; ``depth``, its number of turns; ``conv_id``, the
    smallest conversation that starts with it (its members); ``parent_conv_id``,
    the same of the node one turn shorter, NULL for the root; ``n_convs``,
    members; ``n_children``; ``n_leaves``, nodes without children in its
    subtree, itself included; ``saved_tokens``, words that needn't be read
    again if each node's last text is read once for all members, summed over
    the subtree; ``ends_sha256``, digest of the ids, comma-joined in ascending
    order, of the conversations that end here.

    A conversation without turns (an empty path) ends at the root. Equal
    conversations are members of the same nodes. No conversations give no
    nodes, not even a root. What a step finds is written to the shared folder.
    """
    spark = paths.sparkSession
    ended = materialize(_distinct_paths(paths.select(F.col("conv_id").cast("long"), "path")), "conversations")
    folder = scratch_path(spark, "prefixes")
    deepest = ended.agg(F.max("depth")).first()[0] or 0
    number = lambda value, name: F.lit(value).cast("long").alias(name)
    found, left = [], None
    for least in range(deepest - deepest % TURNS_AT_ONCE, -1, -TURNS_AT_ONCE):
        here = ended.where(F.col("depth").between(least, least + TURNS_AT_ONCE - 1)).select(
            "path", "depth", "conv_id", "n_convs", F.col("n_convs").alias("n_ended"),
            *(number(0, name) for name in ("n_children", "n_leaves", "saved_tokens")))
        found.append(f"{folder}/{least}")
        _take_off(here if left is None else here.unionByName(left), least).write.parquet(found[-1])
        left = spark.read.parquet(found[-1]).where(F.col("depth") == least).select(
            first_turns(F.col("path"), least - 1).alias("path"), number(least - 1, "depth"), "conv_id", "n_convs",
            number(0, "n_ended"), number(1, "n_children"), "n_leaves", "saved_tokens")
    nobody = F.sha2(F.lit("").cast("binary"), 256)
    nodes = spark.read.parquet(*found).join(ended.select("path", "ends_sha256"), "path", "left")
    return _with_parents(nodes.withColumn("ends_sha256", F.coalesce("ends_sha256", nobody)), spark.read.parquet(*found))


def _take_off(rows: DataFrame, least: int) -> DataFrame:
    """All nodes with ``least`` turns or more that ``rows`` start with.

    A row is a whole conversation or, with one child and no end, what a deeper
    node hands to its parent. Rows first make nodes; these then add what they
    have of their own to every node above them.
    """
    starts = F.explode(F.sequence(F.col("depth"), F.lit(least).cast("long"), F.lit(-1).cast("long"))).alias("at")
    group = (first_turns(F.col("path"), F.col("at").cast("int")).alias("path"), F.col("at").alias("depth"))
    own = lambda name: F.sum(F.when(F.col("at") == F.col("depth"), F.col(name)).otherwise(0)).alias(name)
    nodes = rows.select("*", starts).groupBy(*group).agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"),
        *map(own, ("n_ended", "n_children", "n_leaves", "saved_tokens")))
    words = F.coalesce(F.conv(F.hex(F.substring(F.col("path"), F.length("path") - 3, F.lit(4))), 16, 10).cast("long"), F.lit(0))
    nodes = nodes.withColumns({
        # Where all members end, nothing follows.
        "n_leaves": F.col("n_leaves") + (F.col("n_ended") == F.col("n_convs")).cast("long"),
        "saved_tokens": F.col("saved_tokens") + (F.col("n_convs") - 1) * words})
    # Nodes below have no more members than their ancestor, and no smaller one.
    return nodes.select("*", starts).groupBy(*group).agg(
        F.min("conv_id").alias("conv_id"), F.max("n_convs").alias("n_convs"),
        F.sum(F.when(F.col("at") == F.col("depth"), F.col("n_children")).otherwise((F.col("at") == F.col("depth") - 1).cast("long"))).alias("n_children"),
        F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))


def _with_parents(nodes: DataFrame, parents: DataFrame) -> DataFrame:
    """Adds each node's parent; ``parents`` are the same nodes.

    At most a thousand nodes can be parent of over a thousandth of all nodes.
    These are sent to all tasks; the others are joined by path, where none of
    them weighs much.
    """
    wide = F.col("n_children") > parents.count() * WIDE_SHARE
    parents = parents.select(F.col("path").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    few = F.broadcast(parents.where(wide).drop("n_children"))
    below = nodes.where("depth > 0").withColumn("parent", first_turns(F.col("path"), (F.col("depth") - 1).cast("int")))
    joined = (below.join(few, "parent").unionByName(
        below.join(few.select("parent"), "parent", "left_anti").join(parents.where(~wide).drop("n_children"), "parent"))
        .drop("parent").unionByName(nodes.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long"))))
    return joined.select("path", "conv_id", F.col("depth").cast("long"), "parent_conv_id", "n_convs", "n_children",
                         "n_leaves", "saved_tokens", "ends_sha256")
