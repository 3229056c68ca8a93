"""Byte-pair encoding of whole texts with word ends, and decoding.

A text is split into words as the vocabulary's file says, and each distinct
word of a task is encoded once: the boundaries of its parts and the ranks of
adjacent pairs lie in two short lists; the pair of the lowest rank, the
leftmost of equals, loses the boundary in its middle, and the ranks beside it are
looked up anew.  Very long words hold the same in a heap, since scanning the
list again and again would take quadratic time.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattgrid.session import ship_package
from wattgrid.sources.tables import read_table

LONG_WORD = 100
KNOWN_WORDS = 1 << 19
PART_CHARS = 1 << 20
BATCH_BYTES = 1 << 23
NO_MERGE = 1 << 30

# How this kind of vocabulary splits lower-case text into words; white space is dropped.
_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
_SPACE = re.compile("[ \t\n]")


def _byte_signs() -> dict[int, str]:
    """The printable sign that stands for each byte: visible Latin-1 characters for themselves, then U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(0x100 + i) for i, b in enumerate(hidden)}


def _is_assigned(word: str) -> bool:
    return word.isascii() or all(unicodedata.category(c) != "Cn" for c in word)


class WordEncoder:
    """Encodes and decodes texts by a vocabulary file of the tokenizers library whose words have an end mark."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        model = content["model"]
        self.ids, self.end = model["vocab"], model["end_of_word_suffix"]
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
        special = {token["content"]: token["id"] for token in content["added_tokens"]}
        self.special = {text: np.uint32(i).tobytes() for text, i in special.items()}
        self.cut = re.compile("(" + "|".join(map(re.escape, special)) + ")")
        self.tokens = {i: text for text, i in (self.ids | special).items()}
        self.signs = _byte_signs()
        self.known: dict[str, bytes] = {}
        self.path = path

    def _merged_short(self, word: str, bounds: list[int]) -> list[int]:
        """The boundaries that are left when no adjacent parts can be merged."""
        ranks, find = self.ranks, lambda i: self.ranks.get(
            (word[bounds[i]:bounds[i + 1]], word[bounds[i + 1]:bounds[i + 2]]), NO_MERGE)
        ranks = [find(i) for i in range(len(bounds) - 2)]
        while ranks and (least := min(ranks)) < NO_MERGE:
            i = ranks.index(least)
            del bounds[i + 1], ranks[i]
            if i < len(ranks):
                ranks[i] = find(i)
            if i:
                ranks[i - 1] = find(i - 1)
        return bounds

    def _merged_long(self, word: str, bounds: list[int]) -> list[int]:
        """As ``_merged_short``, by a heap of pairs; outdated ones are skipped."""
        last = len(bounds) - 1
        after, before = list(range(1, last + 2)), list(range(-1, last))
        heap, find = [], lambda i, j, k: self.ranks.get((word[bounds[i]:bounds[j]], word[bounds[j]:bounds[k]]))

        def push(i: int) -> None:
            if 0 <= i and after[i] < last and (rank := find(i, after[i], after[after[i]])) is not None:
                heapq.heappush(heap, (rank, i, after[i], after[after[i]]))

        for i in range(last - 1):
            push(i)
        while heap:
            _, i, j, k = heapq.heappop(heap)
            if after[i] == j and after[j] == k:
                after[i], before[k], after[j] = k, i, -1
                push(before[i])
                push(i)
        out = [0]
        while out[-1] != last:
            out.append(after[out[-1]])
        return [bounds[i] for i in out]

    def encode_word(self, word: str) -> bytes:
        """The ids of one word as little-endian 32-bit integers."""
        signs = "".join(map(self.signs.__getitem__, word.encode()))
        bounds = [*range(len(signs)), len(signs) + len(self.end)]
        signs += self.end
        bounds = (self._merged_short if len(bounds) <= LONG_WORD else self._merged_long)(signs, bounds)
        return np.array([self.ids[signs[a:b]] for a, b in zip(bounds, bounds[1:])], "<u4").tobytes()

    def _words(self, text: str) -> list[str]:
        """The words of a text without special tokens."""
        # Lower case goes sign by sign, without the form of sigma that ends a word.
        words = _WORDS.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())
        # How signs newer than this Python's tables are split, only the library knows.
        return words if all(map(_is_assigned, set(words).difference(self.known))) else self._library_words(text)

    def _library_words(self, text: str) -> list[str]:
        tokenizer = _library(self.path)
        text = tokenizer.normalizer.normalize_str(text)
        return [text[a:b] for _, (a, b) in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def encode(self, text: str) -> bytes:
        """The ids of a whole text as little-endian 32-bit integers; special tokens in it count as such."""
        out, begin = [], 0
        while begin < len(text):
            # White space is in no word and no special token.
            cut = _SPACE.search(text, begin + PART_CHARS)
            end = cut.start() if cut else len(text)
            for part in self.cut.split(text[begin:end]):
                if part in self.special:
                    out.append(self.special[part])
                    continue
                words = self._words(part)
                new = {word: self.encode_word(word) for word in set(words).difference(self.known)}
                self.known |= new
                out.append(b"".join(map(self.known.__getitem__, words)))
                if len(self.known) > KNOWN_WORDS:
                    self.known.clear()
                for word in new:
                    if len(word) > LONG_WORD or not _is_assigned(word):
                        self.known.pop(word, None)
            begin = end
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """The tokens of the ids with a space between each two, as a vocabulary without a decoder gives them."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@cache
def _library(path: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


@cache
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def encoded_texts(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """Per row ``doc_id``, ``token_ids`` (little-endian 32-bit integers) and ``decoded``, the text these give.

    No tokens are added; the strings of special tokens inside a text become
    those tokens.  A null text counts as empty; null or repeated ids keep
    their rows; an empty table gives an empty result; further columns of
    ``docs`` are ignored.  ``vocabulary`` must be readable on every executor.
    """
    ship_package(docs.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary)
        names = ["doc_id", "token_ids", "decoded"]
        for batch in batches:
            begin, ids, decoded, size = 0, [], [], 0
            for i, value in enumerate(batch.column(1)):
                ids.append(encoder.encode(value.as_py() or ""))
                decoded.append(encoder.decode(ids[-1]))
                size += len(ids[-1]) + len(decoded[-1])
                if size >= BATCH_BYTES or i == batch.num_rows - 1:
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(begin, len(ids)), pa.array(ids, pa.binary()),
                                                      pa.array(decoded, pa.string())], names=names)
                    begin, ids, decoded, size = i + 1, [], [], 0

    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType),
                           T.StructField("token_ids", T.BinaryType()), T.StructField("decoded", T.StringType())])
    return docs.select("doc_id", F.col(text)).mapInArrow(encode, schema)


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of tokens of all documents, and digests of their ids and of the decoded texts."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encoded_texts(read_table(spark, tables_dir, "documents"), path).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
