"""Phrases of two to four words that occur together more often than their parts suggest.

A word's fingerprint is the difference of two prefix sums of a polynomial over
the bytes of a block of texts, and a phrase's the same over the fingerprints
of its words, so numpy hashes every phrase of a block at once.  Only
fingerprints and their counts are shuffled: first those of words, then of
pairs, then of longer phrases.  A phrase with a part that is too rare is left
out on the way, since it cannot be more frequent than its parts.

Fingerprints of different phrases can be equal, so they only say which
phrases may be frequent enough.  A last pass goes to the places where those
occur, compares and counts them by their text, and sends nothing else of the
text.  So all numbers are exact.

What the tasks share is one bit per group of fingerprints, ``FILTER_BITS`` at
most.  With more than some eight million frequent phrases it holds back
less, and more is shuffled, with the same result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattgrid.llm.words import mix
from wattgrid.session import materialize, ship_package
from wattgrid.sources.tables import read_table

MOST_WORDS = 4
BLOCK_BYTES = 1 << 21
FILTER_BITS = 1 << 28
BITS_PER_FINGERPRINT = 32
UNKNOWN_LANGUAGE = "und"

_PIECE_END = re.compile(rb"[.,;:!?\x0A-\x0D]")
_ENDS_PIECE = np.zeros(256, bool)
_ENDS_PIECE[list(b".,;:!?\x0A\x0B\x0C\x0D")] = True
_IN_WORD = ~_ENDS_PIECE
_IN_WORD[[0x09, 0x20]] = False
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


@cache
def _powers(base: int, digits: int) -> np.ndarray:
    """The first ``2 ** digits`` powers of ``base`` modulo 2**64."""
    factors = np.full(1 << digits, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


def polynomial_hashes(values: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of each run ``values[begin:end]``, the same wherever the run lies."""
    digits = len(values).bit_length()
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(_BASE, digits)[:len(values)], out=sums[1:])
    return mix((sums[ends] - sums[begins]) * _powers(_INVERSE, digits)[begins])


class Block(NamedTuple):
    """The words of several texts: where they lie in ``data``, their hashes, pieces and languages."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    pieces: np.ndarray
    languages: np.ndarray
    names: list[str]

    def in_piece(self, n: int) -> np.ndarray:
        """Whether ``n`` words from each word on lie in one piece."""
        return self.pieces[:max(len(self.pieces) - n + 1, 0)] == self.pieces[n - 1:]

    def fingerprints(self, n: int, bits: int) -> np.ndarray:
        """The fingerprint of the ``n`` words from each word on, in their language."""
        begins = np.arange(max(len(self.hashes) - n + 1, 0))
        seeds = np.array([int.from_bytes(blake2b(name.encode(), digest_size=8).digest()) for name in self.names], np.uint64)
        found = polynomial_hashes(self.hashes, begins, begins + n) + np.uint64(n)
        return mix(found ^ seeds[self.languages[:len(begins)]]) >> np.uint64(64 - bits)


def _parts(text: bytes) -> Iterator[bytes]:
    """A long text cut where pieces end; no phrase goes beyond one."""
    begin = 0
    while len(text) - begin > BLOCK_BYTES and (cut := _PIECE_END.search(text, begin + BLOCK_BYTES)):
        yield text[begin:cut.start()]
        begin = cut.end()
    yield text[begin:]


def _block(texts: list[bytes], languages: list[int], names: list[str]) -> Block:
    data = np.frombuffer(b"\n".join(texts).lower() + b"\n", np.uint8)
    edges = np.flatnonzero(np.diff(_IN_WORD[data].view(np.int8), prepend=np.int8(0)))
    starts, ends = edges[0::2], edges[1::2]
    owners = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts, side="right")
    return Block(data, starts, ends, polynomial_hashes(_BYTE_VALUES[data], starts, ends),
                 np.cumsum(_ENDS_PIECE[data], dtype=np.int64)[starts], np.array(languages, np.int64)[owners], names)


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    """The words of all (text, language) rows in blocks of bounded size."""
    for batch in batches:
        coded = batch.column(1).dictionary_encode()
        names = coded.dictionary.to_pylist()
        texts, languages, size = [], [], 0
        for text, language in zip(batch.column(0).cast(pa.large_binary()), coded.indices.to_pylist(), strict=True):
            for part in _parts(text.as_py()):
                texts.append(part)
                languages.append(language)
                size += len(part) + 1
                if size >= BLOCK_BYTES:
                    yield _block(texts, languages, names)
                    texts, languages, size = [], [], 0
        if texts:
            yield _block(texts, languages, names)


def _bit_places(bits: int, size: int) -> int:
    """How far a fingerprint of ``bits`` bits is shifted to give its place among ``size`` bits."""
    return max(bits - (size.bit_length() - 1), 0)


def _may_be_frequent(bitmap: np.ndarray, fingerprints: np.ndarray, bits: int) -> np.ndarray:
    place = fingerprints >> np.uint64(_bit_places(bits, 64 * len(bitmap)))
    return (bitmap[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) != 0


def _shared_filter(frequent: DataFrame, bits: int) -> Broadcast:
    """A bitmap with the bits of all ``frequent`` fingerprints, of a size that fits their number up to a limit."""
    size = 1 << (min(max(frequent.count() * BITS_PER_FINGERPRINT, 64), FILTER_BITS) - 1).bit_length()
    place = F.shiftrightunsigned("fingerprint", _bit_places(bits, size))
    table = frequent.select(place.alias("place")).groupBy(F.shiftrightunsigned("place", 6).alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(place & 63 as int))")).alias("value")).toArrow()
    bitmap = np.zeros(size // 64, np.int64)
    bitmap[table["at"].to_numpy()] = table["value"].to_numpy()
    return frequent.sparkSession.sparkContext.broadcast(bitmap.view(np.uint64))


def _frequent_fingerprints(texts: DataFrame, lengths: tuple[int, ...], least: int, bits: int,
                           parts: Broadcast | None = None, part_words: int = 1) -> DataFrame:
    """Stored fingerprints of phrases of these ``lengths`` that occur ``least`` times, given those of their parts."""

    def count(batches):
        for block in blocks(batches):
            frequent = None if parts is None else _may_be_frequent(parts.value, block.fingerprints(part_words, bits), bits)
            for n in lengths:
                whole = block.in_piece(n)
                for k in range(n - part_words + 1 if frequent is not None else 0):
                    whole = whole & frequent[k:k + len(whole)]
                found, times = np.unique(block.fingerprints(n, bits)[whole], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(times, pa.int64())],
                                                 names=["fingerprint", "times"])

    counted = texts.mapInArrow(count, "fingerprint bigint, times bigint").groupBy("fingerprint").agg(
        F.sum("times").alias("times"))
    return materialize(counted.where(F.col("times") >= least).select("fingerprint"))


def _phrase_batch(block: Block, begins: np.ndarray, n: int, times: np.ndarray) -> pa.RecordBatch:
    text = block.data.tobytes()
    phrases = [b" ".join(text[s:e].split()) for s, e in zip(block.starts[begins], block.ends[begins + n - 1], strict=True)]
    languages = [block.names[i] for i in block.languages[begins]]
    return pa.RecordBatch.from_arrays(
        [pa.array(languages, pa.string()), pa.array(phrases, pa.binary()).cast(pa.string()), pa.array(times, pa.int64())],
        names=["lang", "phrase", "times"])


def _counted_by_text(block: Block, frequent: np.ndarray, bits: int) -> Iterator[pa.RecordBatch]:
    """Phrases of a block that may be frequent, told apart by their text, and the number of words per language."""
    lengths = block.ends - block.starts
    offsets = np.concatenate(([0], np.cumsum(lengths))).astype(np.int64)
    words = pa.Array.from_buffers(pa.large_binary(), len(lengths), [
        None, pa.py_buffer(offsets), pa.py_buffer(block.data[_IN_WORD[block.data]])]).dictionary_encode()
    ids = words.indices.to_numpy().astype(np.int64)
    # The number of the language, then of the phrase of one word less, from each word on.
    before, begins = block.languages.copy(), np.arange(len(ids))
    for n in range(1, MOST_WORDS + 1):
        whole = block.in_piece(n) & _may_be_frequent(frequent, block.fingerprints(n, bits), bits)
        begins = begins[:np.searchsorted(begins, len(whole))]
        begins = begins[whole[begins]]
        _, first, numbers, times = np.unique(before[begins] * len(words.dictionary) + ids[begins + n - 1],
                                             return_index=True, return_inverse=True, return_counts=True)
        before[begins] = numbers
        yield _phrase_batch(block, begins[first], n, times)
    totals = np.bincount(block.languages, minlength=len(block.names))
    yield pa.RecordBatch.from_arrays([pa.array(block.names, pa.string()), pa.nulls(len(totals), pa.string()),
                                      pa.array(totals, pa.int64())], names=["lang", "phrase", "times"])


def frequent_phrases(docs: DataFrame, least: int = 30, text: str = "text", language: str = "lang",
                     bits: int = 64) -> DataFrame:
    """Exact counts of all words and phrases of up to four words that occur ``least`` times in their language.

    Returns stored rows of ``lang``, ``phrase`` and ``times``; a null phrase
    has the number of all words.  ``bits`` is the length of a fingerprint; short
    ones cost time and change nothing else.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col(text), F.lit("")), F.coalesce(F.col(language), F.lit(UNKNOWN_LANGUAGE)))
    words = _frequent_fingerprints(texts, (1,), least, bits)
    pairs = _frequent_fingerprints(texts, (2,), least, bits, _shared_filter(words, bits))
    longer = _frequent_fingerprints(texts, (3, 4), least, bits, _shared_filter(pairs, bits), part_words=2)
    frequent = _shared_filter(words.unionByName(pairs).unionByName(longer), bits)

    def count(batches):
        for block in blocks(batches):
            yield from _counted_by_text(block, frequent.value, bits)

    counted = texts.mapInArrow(count, "lang string, phrase string, times bigint").groupBy("lang", "phrase").agg(
        F.sum("times").alias("times"))
    return materialize(counted.where(F.col("phrase").isNull() | (F.col("times") >= least)))


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, scale: int = 2_000_000, covered: int = 80,
                 text: str = "text", language: str = "lang", bits: int = 64) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together.

    ``a`` is how often a phrase of two to four words occurs, at least
    ``least`` times, and ``l`` and ``r`` how often the parts before and after a
    cut do.  Its score is ``scale * a / (l + r)``, rounded down, at the cut
    where that is lowest.  A phrase is left out if a longer one contains it and
    occurs at least ``covered`` percent as often.  ``n`` is the number of all
    words of the language.

    A null text has no words and a null language is ``und``; repeated rows
    count again; an empty table gives an empty result; further columns of
    ``docs`` are ignored.
    """
    counted = frequent_phrases(docs, least, text, language, bits)
    frequent = counted.where(F.col("phrase").isNotNull())
    phrases = frequent.select("lang", "phrase", F.col("times").alias("a"), F.split("phrase", " ").alias("words")).where(
        F.size("words") > 1)

    def part(name: str) -> DataFrame:
        return frequent.select("lang", F.col("phrase").alias(f"{name}_phrase"), F.col("times").alias(name))

    def joined(begin, length):
        return F.array_join(F.slice("words", begin, length), " ")

    cuts = phrases.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", joined(F.lit(1), F.col("k")).alias("l_phrase"),
                       joined(F.col("k") + 1, F.size("words") - F.col("k")).alias("r_phrase"))
    cuts = cuts.join(part("l"), ["lang", "l_phrase"]).join(part("r"), ["lang", "r_phrase"])
    # Decimals, since the product may not fit into 64 bits.
    score = F.expr(f"cast(a as decimal(20, 0)) * {scale} div (l + r)")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    longer = phrases.where(F.size("words") > 2).select("lang", "a", "words", F.explode(
        F.sequence(F.lit(2), F.size("words") - 1)).alias("length"))
    inside = longer.select("lang", "a", "words", "length", F.explode(
        F.sequence(F.lit(1), F.size("words") - F.col("length") + 1)).alias("begin"))
    inside = inside.groupBy("lang", joined(F.col("begin"), F.col("length")).alias("phrase")).agg(F.max("a").alias("longest"))
    kept = scored.join(inside, ["lang", "phrase"], "left").where(
        F.col("longest").isNull() | (100 * F.col("longest") < covered * F.col("a")))

    ordered = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.select("lang", "phrase", "a", "cut.*").withColumn("rank", F.row_number().over(ordered)).where(
        F.col("rank") <= top)
    totals = counted.where(F.col("phrase").isNull()).select("lang", F.col("times").alias("n"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r",
                                              "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language of the documents."""
    return collocations(read_table(spark, tables_dir, "documents"))
