"""Finding documents that contain benchmark items, also in another order.

Word runs of a document and of a benchmark item that share a five-word seed
are compared by greedy string tiling: the longest common run that overlaps no
earlier one is marked, again and again, until no run of five words is left.
The marked share of the item's words tells how much of it the document
contains, however its passages are ordered.  Equal runs are found by
Karp-Rabin hashes of five-word windows, running along the texts.

The benchmark is a query set: it is searched in blocks of bounded size, each
block in one pass over the documents without any shuffle.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattgrid.llm.words import SHINGLE_WORDS, blocks, window_hashes, words
from wattgrid.session import ship_package
from wattgrid.sources.tables import read_table

# Bytes of benchmark text that one pass holds in every task.
QUERY_BYTES = 16 << 20
# A word window that more items than these have says little about any of them.
COMMON = 50


class Items(NamedTuple):
    """A block of benchmark items.

    ``windows`` are the hashes of all word windows, item by item from
    ``first`` on and sorted within each, with their ``place`` in the item;
    ``known`` has them all in order.  ``seeds`` are those that make an item a
    candidate, with its ``owner``.  ``short`` finds items of fewer words than
    a window by the hash of all their words.
    """

    windows: np.ndarray
    place: np.ndarray
    first: np.ndarray
    known: np.ndarray
    seeds: np.ndarray
    owner: np.ndarray
    short: dict[int, list[int]]
    ids: list
    sizes: np.ndarray


def short_hash(hashes: np.ndarray) -> int:
    """The hash of all words of a text that has fewer than a window."""
    return int(window_hashes(hashes, len(hashes))[0]) ^ len(hashes)


def seed_windows(windows: np.ndarray, owner: np.ndarray, place: np.ndarray, sizes: np.ndarray, threshold: float) -> np.ndarray:
    """Whether each window makes its item a candidate where a document has it.

    Windows of more than ``COMMON`` others, such as those of a prompt that
    thousands of items begin with, do not, unless they alone could cover
    enough of the item.
    """
    _, back, times = np.unique(windows, return_inverse=True, return_counts=True)
    common = times[back] > COMMON
    at = np.flatnonzero(common)
    # A window covers its words up to the next common one of the same item.
    step = np.full(len(at), SHINGLE_WORDS)
    step[:-1] = np.where(owner[at[1:]] == owner[at[:-1]], np.minimum(place[at[1:]] - place[at[:-1]], SHINGLE_WORDS), SHINGLE_WORDS)
    covered = np.bincount(owner[at], weights=step, minlength=len(sizes))
    return ~common | (covered >= threshold * sizes)[owner]


def index_items(ids: list, texts: list[bytes | None], threshold: float) -> Items:
    found = words(texts)
    windows = window_hashes(found.hashes, SHINGLE_WORDS)
    sizes = np.diff(found.first)
    begins = np.arange(len(windows))
    owner = np.searchsorted(found.first, begins, side="right") - 1
    place = begins - found.first[owner]
    whole = place + SHINGLE_WORDS <= sizes[owner]
    windows, owner, place = windows[whole], owner[whole], place[whole]
    seeds = np.flatnonzero(seed_windows(windows, owner, place, sizes, threshold))
    seeds = seeds[np.argsort(windows[seeds], kind="stable")]
    order = np.lexsort((windows, owner))
    short: dict[int, list[int]] = {}
    for i in np.flatnonzero((sizes > 0) & (sizes < SHINGLE_WORDS)):
        short.setdefault(short_hash(found.hashes[found.first[i]:found.first[i + 1]]), []).append(int(i))
    return Items(windows[order], place[order], np.searchsorted(owner[order], np.arange(len(sizes) + 1)), np.unique(windows),
                 windows[seeds], owner[seeds], short, ids, sizes)


def matches(ordered: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of equal values in ``wanted`` and in ``ordered``, every pair of them."""
    low = np.searchsorted(ordered, wanted)
    times = np.searchsorted(ordered, wanted, side="right") - low
    return (np.repeat(np.arange(len(wanted)), times),
            np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum()))


def tiled_words(doc_places: np.ndarray, item_places: np.ndarray, n_words: int) -> int:
    """Words of an item inside greedy tiles, from the places of equal five-word windows in both texts."""
    order = np.lexsort((item_places, doc_places - item_places))
    d, i = doc_places[order], item_places[order]
    breaks = np.flatnonzero((np.diff(d - i) != 0) | (np.diff(i) != 1)) + 1
    begins = np.concatenate(([0], breaks))
    lengths = np.diff(np.concatenate((begins, [len(d)]))) + SHINGLE_WORDS - 1
    heap = [(-int(n), int(i[b]), int(d[b])) for b, n in zip(begins, lengths, strict=True)]
    heapq.heapify(heap)
    in_item, in_doc = np.zeros(n_words, bool), set()
    while heap:
        n, at, doc_at = heapq.heappop(heap)
        free = [k for k in range(-n) if not in_item[at + k] and doc_at + k not in in_doc]
        if len(free) == -n:
            in_item[at: at - n] = True
            in_doc.update(range(doc_at, doc_at - n))
            continue
        # Part of the run is taken: what is left of it competes again with its own length.
        for run in np.split(np.array(free, int), np.flatnonzero(np.diff(free) != 1) + 1):
            if len(run) >= SHINGLE_WORDS:
                heapq.heappush(heap, (-len(run), at + int(run[0]), doc_at + int(run[0])))
    return int(in_item.sum())


def leaks(texts: list[bytes | None], items: Items, threshold: float) -> Iterator[tuple[int, int, float]]:
    """(text, item, coverage) of each text that contains at least ``threshold`` of an item's words."""
    found = words(texts)
    for i in np.flatnonzero((np.diff(found.first) > 0) & (np.diff(found.first) < SHINGLE_WORDS)) if items.short else ():
        for item in items.short.get(short_hash(found.hashes[found.first[i]:found.first[i + 1]]), ()):
            yield int(i), item, 1.0
    windows = window_hashes(found.hashes, SHINGLE_WORDS)
    if not len(windows) or not len(items.known):
        return
    hits = np.flatnonzero(items.known[np.minimum(np.searchsorted(items.known, windows), len(items.known) - 1)] == windows)
    text_of = np.searchsorted(found.first, hits, side="right") - 1
    within = hits + SHINGLE_WORDS <= found.first[text_of + 1]
    hits, text_of = hits[within], text_of[within]
    for group in np.split(np.arange(len(hits)), np.flatnonzero(np.diff(text_of)) + 1) if len(hits) else ():
        text, own = int(text_of[group[0]]), hits[group]
        for item in np.unique(items.owner[matches(items.seeds, np.unique(windows[own]))[1]]).tolist():
            begin, end = items.first[item:item + 2]
            at, hit = matches(items.windows[begin:end], windows[own])
            places = items.place[begin:end][hit]
            # Windows at k places of an item cover 5k words at most, so fewer cannot reach the threshold.
            wanted = threshold * items.sizes[item]
            if SHINGLE_WORDS * len(np.unique(places)) < wanted:
                continue
            covered = tiled_words(own[at] - found.first[text], places, int(items.sizes[item]))
            if covered >= wanted:
                yield text, item, covered / float(items.sizes[item])


def item_blocks(benchmark: DataFrame, threshold: float) -> Iterator[Items]:
    """The benchmark in blocks of about QUERY_BYTES."""
    benchmark = benchmark.where(F.col("text").isNotNull()).select("item_id", F.col("text").cast("binary"))
    size = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = 1 + size // QUERY_BYTES
    for k in range(parts):
        rows = benchmark.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == k).collect()
        yield index_items([r["item_id"] for r in rows], [bytes(r["text"]) for r in rows], threshold)


def find_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.75) -> DataFrame:
    """One row per document and benchmark item it contains: doc_id, item_id, coverage.

    Null texts and items contain nothing.  Items of fewer than five words are
    found where they are all of a document, since within prose they say little.
    Repeated rows are reported once each; an empty table gives an empty
    result; further columns are ignored.
    """
    ship_package(docs.sparkSession)
    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType),
                           T.StructField("item_id", benchmark.schema["item_id"].dataType),
                           T.StructField("coverage", T.DoubleType())])

    def search(shared):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            items = shared.value
            for batch in batches:
                for begin, texts in blocks(batch.column(1)):
                    found = [(batch.column(0)[begin + i].as_py(), items.ids[k], c)
                             for i, k, c in leaks(texts, items, threshold)]
                    if found:
                        doc_ids, item_ids, coverage = map(list, zip(*found, strict=True))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(doc_ids, batch.schema[0].type), pa.array(item_ids), pa.array(coverage)],
                            names=schema.names)
        return run

    result = docs.sparkSession.createDataFrame([], schema)
    for items in item_blocks(benchmark, threshold):
        shared = docs.sparkSession.sparkContext.broadcast(items)
        result = result.unionByName(docs.select("doc_id", "text").mapInArrow(search(shared), schema))
    return result


def without_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.75) -> DataFrame:
    """The rows of ``docs`` in which ``find_leaks`` finds no benchmark item, with all their columns.

    Repeated rows stay as often as they were, and null texts stay too.
    """
    ship_package(docs.sparkSession)
    at = docs.columns.index("text")

    def search(shared):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(batch.num_rows, bool)
                for begin, texts in blocks(batch.column(at)):
                    for i, _, _ in leaks(texts, shared.value, threshold):
                        keep[begin + i] = False
                yield batch.filter(pa.array(keep))
        return run

    for items in item_blocks(benchmark, threshold):
        docs = docs.mapInArrow(search(docs.sparkSession.sparkContext.broadcast(items)), docs.schema)
    return docs


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents that contain three quarters or more of a benchmark item's words, with the items."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
