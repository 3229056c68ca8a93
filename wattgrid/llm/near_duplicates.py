"""Near duplicates: documents that share three quarters of their word shingles.

A document is the set of its five-word shingles, hashed by one function; its
sketch is the SKETCH_SIZE smallest hashes.  Documents with equal sets are one
node from the start.  Then:

1. Inverted lists of the retained hashes bring overlapping sketches together.
   Of each sketch only the rarest hashes are listed: two sketches that share
   m hashes share one even if each leaves out its m - 1 most frequent ones.
   So a passage found in thousands of documents makes no list of its own,
   unless it is most of a document.
2. Each list links its members to its most typical member only, which joins
   large groups of copies with about one comparison per document.
3. What is still apart is compared in pairs in short lists, and with two
   members of each long one.
4. Candidates pass an estimate from the union of their sketches and are then
   confirmed on their full sets.  Connected documents form a group.
5. The few members of long lists that are still outside the list's largest
   group are searched, in blocks, for links with all members of such lists.

Nothing about all documents reaches the driver, and no list is gathered in
one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattgrid.llm.words import blocks, mix, shingle_sets, words
from wattgrid.operators.ranking import join_null_safe
from wattgrid.session import materialize, ship_package
from wattgrid.sources.files import file_system
from wattgrid.sources.tables import read_table

SKETCH_SIZE = 64
# Hashes that the sketches of two linked documents share at the least: three quarters of the smaller
# sketch are expected, with a deviation below 3.5, and more than five deviations are allowed for.
SHARED_AT_LEAST = 29
# Estimates are off by up to 0.055 per deviation, so candidates get more than five of them.
LEAST_ESTIMATE = 0.45
# Longest list whose members are compared in pairs.
SHORT_LIST = 24
# Bytes of full sets that a task searches at a time.
BLOCK_BYTES = 16 << 20
BROADCAST_IDS = 1_000_000


def _hashed(docs: DataFrame, full: bool) -> DataFrame:
    """Per row doc_id, a hash of its text, n_shingles, a 128-bit hash of the set (set_a, set_b), and its sketch or full set."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, texts in blocks(batch.column(2)):
                sets = list(shingle_sets(words(texts)))
                keys = [(int(mix(s).sum().view(np.int64)), int(mix(s ^ np.uint64(len(s))).sum().view(np.int64)))
                        for s in sets]
                hashes = (pa.array([s.tobytes() for s in sets], pa.binary()) if full else
                          pa.array([s[:SKETCH_SIZE].view(np.int64) for s in sets], pa.list_(pa.int64())))
                yield pa.RecordBatch.from_arrays(
                    [*[column.slice(begin, len(texts)) for column in batch.columns[:2]],
                     pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([k[0] for k in keys], pa.int64()), pa.array([k[1] for k in keys], pa.int64()), hashes],
                    names=schema.names)

    schema = T.StructType([
        T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("text_key", T.LongType()),
        T.StructField("n_shingles", T.LongType()),
        T.StructField("set_a", T.LongType()), T.StructField("set_b", T.LongType()),
        T.StructField("hashes", T.BinaryType() if full else T.ArrayType(T.LongType()))])
    return docs.select("doc_id", F.xxhash64("text"), "text").mapInArrow(run, schema)


def sketches(nodes: DataFrame) -> DataFrame:
    """(node, hashes), to be joined by a shuffle: arrays are far larger than the planner takes them to be."""
    return nodes.select("node", "hashes").hint("merge")


def listed_hashes(nodes: DataFrame) -> DataFrame:
    """(node, value, common): the rarest hashes of each sketch that another one has too.

    ``common`` tells how typical the sketch is of the documents that have the
    hash: how many of its hashes occur about as often as this one.
    """
    values = nodes.select("node", F.explode("hashes").alias("value"))
    often = values.groupBy("value").agg(F.count(F.lit(1)).alias("df")).where(F.col("df") > 1)
    found = values.join(often, "value").groupBy("node").agg(
        F.sort_array(F.collect_list(F.struct("df", "value"))).alias("shared"))
    size = F.size("hashes")
    needed = F.least(F.ceil(0.75 * size), F.lit(SHARED_AT_LEAST)).cast("int")
    as_often = lambda x: (x["df"] * 3 >= F.col("entry.df") * 2) & (x["df"] * 2 <= F.col("entry.df") * 3)
    # Hashes found nowhere else are the rarest of all; they take the first places and need no list.
    places = size - needed + 1 - (size - F.size("shared"))
    return (found.join(sketches(nodes), "node").where(places > 0)
            .select("node", F.explode(F.slice("shared", F.lit(1), places)).alias("entry"), "shared")
            .select("node", F.col("entry.value").alias("value"), F.size(F.filter("shared", as_often)).alias("common")))


def _pair(a: Column, b: Column) -> list[Column]:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def to_typical(entries: DataFrame) -> DataFrame:
    """Pairs of each list's members with its most typical one."""
    hubs = entries.groupBy("value").agg(F.max(F.struct("common", "node"))["node"].alias("hub"),
                                        F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    return (entries.join(hubs, "value").where(F.col("node") != F.col("hub"))
            .select(*_pair(F.col("node"), F.col("hub"))).distinct())


def still_apart(entries: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs from lists whose members are in different groups: all pairs if short.

    In a long list, those who are not in the group of its most typical member
    are compared with that one and with a member drawn by lot.  Members that
    are equally typical take turns from list to list.
    """
    grouped = entries.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    open_lists = grouped.groupBy("value").agg(
        F.count(F.lit(1)).alias("n"), F.min("root").alias("low"), F.max("root").alias("high"),
        F.max(F.struct("common", F.xxhash64("value", "node"), "node", "root")).alias("hub"),
        F.max(F.struct(F.xxhash64("node", "value"), "node", "root")).alias("lot")).where(F.col("low") != F.col("high"))
    members = materialize(grouped.join(open_lists.select("value", "n", "hub", "lot"), "value"))
    short = members.where(F.col("n") <= SHORT_LIST).select("value", "node", "root")
    other = short.select("value", F.col("node").alias("node_b"), F.col("root").alias("root_b"))
    pairs = short.join(other, "value").where((F.col("node") < F.col("node_b")) & (F.col("root") != F.col("root_b")))
    long = members.where((F.col("n") > SHORT_LIST) & (F.col("root") != F.col("hub.root")))
    drawn = long.where(F.col("root") != F.col("lot.root"))
    return (pairs.select(*_pair(F.col("node"), F.col("node_b")))
            .union(long.select(*_pair(F.col("node"), F.col("hub.node"))))
            .union(drawn.select(*_pair(F.col("node"), F.col("lot.node")))).distinct())


def _lists(column: pa.Array) -> Iterator[np.ndarray]:
    offsets, values = column.offsets.to_numpy(), column.values.to_numpy().view(np.uint64)
    return (values[a:b] for a, b in zip(offsets[:-1], offsets[1:], strict=True))


def likely(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Pairs whose similarity, estimated on the smallest hashes of both sketches together, may be enough."""
    def estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(_lists(batch.column(2)), _lists(batch.column(3)), strict=True):
                both = np.sort(np.concatenate((x, y)))
                equal = both[1:] == both[:-1]
                size = len(both) - np.count_nonzero(equal)
                # Beyond the smaller sketch's last hash a missing hash says nothing, unless the sketch is the whole set.
                if size > SKETCH_SIZE:
                    distinct = both[np.concatenate(([True], ~equal))]
                    size, equal = SKETCH_SIZE, equal & (both[1:] <= distinct[SKETCH_SIZE - 1])
                keep.append(np.count_nonzero(equal) >= LEAST_ESTIMATE * size)
            yield pa.RecordBatch.from_arrays(batch.columns[:2], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    # Sizes alone rule out many pairs before their sketches are fetched.
    side = lambda name: nodes.select(F.col("node").alias(name), F.col("n_shingles").alias(f"n_{name}"),
                                     F.col("hashes").alias(f"hashes_{name}")).hint("merge")
    near = F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * 75
    return (pairs.join(side("a"), "a").join(side("b"), "b").where(near)
            .select("a", "b", "hashes_a", "hashes_b").mapInArrow(estimate, "a bigint, b bigint"))


def full_sets(wanted: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """(node, hashes) of the ``wanted`` nodes with their full sets, built again from the texts and stored."""
    chosen = materialize(nodes.join(wanted, "node", "left_semi").select("node", "first_id", "set_a", "set_b"))
    ids = chosen.select("first_id").distinct()
    ids = F.broadcast(ids) if chosen.count() <= BROADCAST_IDS else ids
    texts = docs.join(ids, docs["doc_id"].eqNullSafe(ids["first_id"]), "left_semi")
    return materialize(_hashed(texts, full=True).join(
        chosen.select("node", "set_a", "set_b"), ["set_a", "set_b"]).select("node", "hashes")
                       .dropDuplicates(["node"]))


def confirmed(pairs: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """Pairs whose full sets are similar enough, stored; the sets are built again for these documents only."""
    pairs = materialize(pairs)
    sets = full_sets(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), nodes, docs)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * common >= 75 * (len(x) + len(y) - common))
            yield pa.RecordBatch.from_arrays(batch.columns[:2], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    side = lambda name: sets.select(F.col("node").alias(name), F.col("hashes").alias(f"hashes_{name}")).hint("merge")
    return materialize(pairs.join(side("a"), "a").join(side("b"), "b")
                       .select("a", "b", "hashes_a", "hashes_b").mapInArrow(compare, "a bigint, b bigint"))


def in_open_lists(entries: DataFrame, groups: DataFrame) -> DataFrame:
    """(node, root, apart) of the members of long lists that hold several groups.

    ``apart`` marks those that are outside the largest group of such a list.
    """
    grouped = entries.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    parts = grouped.groupBy("value", "root").agg(F.count(F.lit(1)).alias("n"))
    open_lists = parts.groupBy("value").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("groups"), F.max(F.struct("n", "root"))["root"].alias("main")).where(
        (F.col("n") > SHORT_LIST) & (F.col("groups") > 1))
    return grouped.join(open_lists.select("value", "main"), "value").groupBy("node").agg(
        F.any_value("root").alias("root"), F.max(F.col("root") != F.col("main")).alias("apart"))


def found_in_blocks(members: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """All links between ``members`` (node, root, apart) of different groups of which one is apart.

    The sets of those apart are a query set, stored in blocks of about
    BLOCK_BYTES.  Each block is searched in one pass over the members, through
    lists of the sets that have a hash, so nothing is shuffled and texts that
    share nothing never meet.
    """
    members = materialize(members)
    sets = materialize(full_sets(members.select("node"), nodes, docs).join(members, "node"))
    apart = sets.where("apart")
    size = apart.agg(F.sum(F.length("hashes"))).first()[0] or 0
    blocks_needed = 1 + size // BLOCK_BYTES
    queries = materialize(apart.select("node", "root", "hashes").repartition(blocks_needed)).inputFiles()

    def search(uris: list[str]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            block = pa.concat_tables(pq.read_table(path, filesystem=system, partitioning=None)
                                     for system, path in map(file_system, uris)).combine_chunks()
            own = [np.frombuffer(x.as_buffer(), np.uint64) for x in block["hashes"]]
            sizes = np.array([len(x) for x in own], np.int64)
            hashes = np.concatenate([np.empty(0, np.uint64), *own])
            order = np.argsort(hashes, kind="stable")
            hashes, owner = hashes[order], np.repeat(np.arange(len(own)), sizes)[order]
            ids, roots = block["node"].to_numpy(), block["root"].to_numpy()
            for batch in batches:
                a, b = [], []
                for node, root, x in zip(*batch.columns, strict=True):
                    x = np.frombuffer(x.as_buffer(), np.uint64)
                    low = np.searchsorted(hashes, x)
                    times = np.searchsorted(hashes, x, side="right") - low
                    at = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
                    common = np.bincount(owner[at], minlength=len(own))
                    linked = ids[(100 * common >= 75 * (len(x) + sizes - common)) & (roots != root.as_py())]
                    a += [node.as_py()] * len(linked)
                    b += linked.tolist()
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])
        return run

    rows = sets.select("node", "root", "hashes")
    links = docs.sparkSession.createDataFrame([], "a bigint, b bigint")
    for k in range(min(blocks_needed, len(queries))):
        links = links.union(rows.mapInArrow(search(queries[k::blocks_needed]), "a bigint, b bigint"))
    return materialize(links)


def connected(links: DataFrame) -> DataFrame:
    """(node, root) of every linked node, ``root`` the smallest node it is connected with.

    Links are turned into stars around ever smaller nodes: first each node's
    larger neighbours move to its smallest neighbour, then its smaller ones.
    """
    def state(frame: DataFrame):
        return frame.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()

    stars = materialize(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct())
    now = state(stars)
    while True:
        both = stars.union(stars.select("root", "node"))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
        larger = (both.where(F.col("root") > F.col("node")).join(least, "node")
                  .select(F.col("root").alias("node"), F.col("least").alias("root")).distinct())
        larger = materialize(larger)
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = (larger.join(least, "node").where(F.col("root") != F.col("least"))
                   .select(F.col("root").alias("node"), F.col("least").alias("root")))
        stars = materialize(smaller.union(least.select("node", "least")).distinct())
        before, now = now, state(stars)
        if before == now:
            return stars


def grouped(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` doc_id, text_key, n_shingles, its group and the group's smallest id.

    Rows without shingles have no group.
    """
    rows = materialize(_hashed(docs, full=False))
    nodes = materialize(
        rows.where(F.col("n_shingles") > 0).groupBy("set_a", "set_b", "n_shingles")
        .agg(F.min("doc_id").alias("first_id"), F.any_value("hashes").alias("hashes"))
        .withColumn("node", F.monotonically_increasing_id()))
    entries = materialize(listed_hashes(nodes))
    links = confirmed(likely(to_typical(entries), nodes), nodes, docs)
    groups = connected(links)
    links = links.union(confirmed(likely(still_apart(entries, groups), nodes), nodes, docs))
    groups = connected(links)
    groups = connected(links.union(found_in_blocks(in_open_lists(entries, groups), nodes, docs)))

    members = materialize(nodes.select("node", "set_a", "set_b", "first_id").join(groups, "node", "left")
                          .withColumn("group", F.coalesce("root", "node")).drop("node", "root"))
    lowest = members.groupBy("group").agg(F.min("first_id").alias("lowest_id"))
    known = members.select("set_a", "set_b", "group").join(lowest, "group")
    return rows.drop("hashes").join(known, ["set_a", "set_b"], "left").drop("set_a", "set_b")


def group_near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, component_id and kept of every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest id that a row is connected with, itself
    included, and ``kept`` marks the rows that have it.  Null texts and texts
    without words have no shingles and are connected with nothing.  Repeated
    rows are in one group and alike in ``kept``; rows that share an id but not
    a text are linked by their texts only.  A null id is larger than all
    others.  An empty table gives an empty result.
    """
    own = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("lowest_id"))
    return grouped(docs).select("doc_id", "n_shingles", own.alias("component_id"),
                                F.col("doc_id").eqNullSafe(own).alias("kept"))


def one_per_group(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with all their columns, one of each near-duplicate group.

    The row with the smallest id stays; of repeated rows one.  Rows without
    words are in no group and all stay.
    """
    rows = materialize(grouped(docs))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "text_key")).alias("first")
    chosen = rows.where(F.col("group").isNotNull()).groupBy("group").agg(first).select("first.doc_id", "first.text_key")
    copies = rows.groupBy("doc_id", "text_key").agg(F.count(F.lit(1)).alias("copies"))
    chosen = materialize(join_null_safe(chosen, copies, ["doc_id", "text_key"]).union(
        rows.where(F.col("group").isNull()).select("doc_id", "text_key", F.lit(1)).distinct()))
    whole = docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("text_key"))
    found = join_null_safe(whole, chosen, ["doc_id", "text_key"])
    once, repeated = found.where(F.col("copies") == 1), found.where(F.col("copies") > 1)
    return once.union(repeated.dropDuplicates(["doc_id", "text_key"])).select("row.*")


def group_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of all documents."""
    return group_near_duplicates(read_table(spark, tables_dir, "documents"))
