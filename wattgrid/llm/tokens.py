"""Token counts of whole texts.

Texts are encoded by a tokenizer's own library inside the tasks and only
their lengths come back.  Pieces of text are handed to the library in
batches of about equal bytes, and a long text is cut into several pieces at
places where no token can span the cut, so neither a batch of long texts nor
one huge text decides a task's memory.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattgrid.session import ship_package
from wattgrid.sources.tables import read_table

PIECE_BYTES = 1 << 15
BATCH_BYTES = 1 << 19
# A single space between two visible characters.  The tokenizer puts such a space at the start of
# the next token and itself adds one before each piece, so the piece starts after the space.
# U+2581 is its own sign for a space.
_SAFE_CUT = re.compile("(?<=[^\\s\u2581]) (?=[^\\s\u2581])")


@cache
def _tokenizer(path: str):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=path)


def pieces(text: str, size: int = PIECE_BYTES) -> Iterator[str]:
    """The text cut at safe places into pieces of at least ``size`` characters, but for the last."""
    begin = 0
    while cut := len(text) - begin > size and _SAFE_CUT.search(text, begin + size):
        yield text[begin: cut.start()]
        begin = cut.end()
    yield text[begin:]


def token_counts(texts: list[str | None], encode) -> list[int]:
    """Tokens per text; ``encode`` takes a list of strings and returns a list of token lists."""
    counts = [0] * len(texts)
    owners, batch, size = [], [], 0

    def flush():
        for owner, tokens in zip(owners, encode(batch), strict=True):
            counts[owner] += len(tokens)
        owners.clear()
        batch.clear()

    for i, text in enumerate(texts):
        for piece in pieces(text) if text else ():
            owners.append(i)
            batch.append(piece)
            size += len(piece.encode())
            if size >= BATCH_BYTES:
                flush()
                size = 0
    flush()
    return counts


def with_token_counts(docs: DataFrame, model_path: str, text: str = "text", limit: int = 4096) -> DataFrame:
    """Per row ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    Begin, end and other special tokens are not added.  A null text counts as
    empty; null or repeated ids keep their rows; an empty table gives an empty
    result; further columns of ``docs`` are ignored.  ``model_path`` must be
    readable on every executor.
    """
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _tokenizer(model_path)
        for batch in batches:
            n = token_counts(batch.column(1).to_pylist(), lambda part: model.encode(part, num_threads=1))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(n, pa.int64())],
                                             names=["doc_id", "n_bytes", "n_tokens"])

    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint")
    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType),
                           T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())])
    return (docs.select("doc_id", F.col(text), size).mapInArrow(count, schema)
            .withColumn("over_limit", F.col("n_tokens") > limit))


def count_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents with the 32k-piece model of the tokenizer folder."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return with_token_counts(read_table(spark, tables_dir, "documents"), path)
