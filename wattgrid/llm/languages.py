"""Language identification of whole texts, also of texts that mix languages.

Per word, the scripts of its letters narrow the candidate languages, and byte
trigrams score them.  A Viterbi pass over the words finds the best labelling
in which each change of language costs a penalty, which gives spans; the
language with the most text is the document's language.

The scores are learned from labelled documents: trigram counts per language
are summed over the cluster and the finished table (languages times buckets)
goes to every task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattgrid.llm.words import Words, blocks, words
from wattgrid.session import ship_package
from wattgrid.sources.tables import read_table

# Labelled documents to learn from, per language; more are thinned at random.
SAMPLE_DOCS = 5_000
# Languages to learn, those with the most documents; further labels are mostly typing errors.
MOST_LANGUAGES = 200
BUCKETS = 1 << 16
SWITCH_PENALTY = 25.0
UNKNOWN = "und"
# How far the mean trigram score of a text may lie below that of its language: long labelled texts stay within
# 2.4 and texts in another language of the same script start at 2.9; short texts vary more.
SCORE_GAP, SHORT_GAP = 2.7, 10.0
# Bytes; what is longer is a code or in a script without spaces, and its trigrams say little about the language.
LONGEST_WORD = 32

# First and last code point of each script's main letters.
SCRIPTS = {
    "latin": (0x00C0, 0x024F),
    "greek": (0x0370, 0x03FF),
    "cyrillic": (0x0400, 0x052F),
    "armenian": (0x0530, 0x058F),
    "hebrew": (0x0590, 0x05FF),
    "arabic": (0x0600, 0x077F),
    "devanagari": (0x0900, 0x097F),
    "bengali": (0x0980, 0x09FF),
    "tamil": (0x0B80, 0x0BFF),
    "thai": (0x0E00, 0x0E7F),
    "georgian": (0x10A0, 0x10FF),
    "kana": (0x3040, 0x30FF),
    "han": (0x3400, 0x9FFF),
    "hangul": (0xAC00, 0xD7AF),
}


def _script_bits() -> np.ndarray:
    """The script's bit for the first two bytes of each UTF-8 letter; 0 for other characters."""
    first, second = np.arange(65536) >> 8, np.arange(65536) & 0xFF
    code = np.where(first >= 0xE0, (first & 0x0F) << 12 | (second & 0x3F) << 6, (first & 0x1F) << 6 | second & 0x3F)
    is_lead = (first >= 0xC2) & (first < 0xF0) & (second >= 0x80) & (second < 0xC0)
    bits = np.zeros(65536, np.uint16)
    for k, (low, high) in enumerate(SCRIPTS.values()):
        bits[is_lead & (code >= low) & (code <= high)] = 1 << k
    # Two bytes are a whole sign up to U+07FF, so digits and symbols among the letters can be told.
    bits[[k for k in np.flatnonzero(bits) if k < 0xE000 and not chr(code[k]).isalpha()]] = 0
    bits[(first >= ord("a")) & (first <= ord("z"))] = 1
    return bits


_SCRIPT_BITS = _script_bits()
_ASCII_LETTER = re.compile(b"[A-Za-z]")


class Model(NamedTuple):
    """Languages, their log probability of each trigram bucket, the scripts they use, and their mean score of own text."""

    languages: list[str]
    scores: np.ndarray
    scripts: np.ndarray
    typical: np.ndarray


def trigrams(found: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A bucket per byte of a word (with its two neighbours), the word's first byte, and its scripts' bits."""
    inside = np.repeat(found.starts, found.lengths)
    offsets = np.cumsum(found.lengths) - found.lengths
    at = inside + np.arange(len(inside)) - np.repeat(offsets, found.lengths)
    data = found.data.astype(np.uint32)
    data[data <= 32] = 32
    before = np.where(at > 0, data[at - 1], 32)
    here, after = data[at], data[np.minimum(at + 1, len(data) - 1)]
    buckets = ((before << 16 | here << 8 | after) * np.uint32(0x9E3779B1)) >> np.uint32(16)
    scripts = np.bitwise_or.reduceat(_SCRIPT_BITS[here << 8 | after], offsets) if len(offsets) else np.empty(0, np.uint16)
    return buckets, offsets, scripts


def learn(labelled: DataFrame, sample_docs: int = SAMPLE_DOCS) -> Model:
    """Fits trigram scores of up to ``MOST_LANGUAGES`` on (text, lang) rows, at most about ``sample_docs`` of each."""
    spark = labelled.sparkSession
    ship_package(spark)
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    common = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(MOST_LANGUAGES)
    sizes = {r["lang"]: r["count"] for r in common.collect()}
    part = F.lit(0.0)
    for lang, n in sizes.items():
        part = F.when(F.col("lang") == lang, F.lit(min(1.0, sample_docs / n))).otherwise(part)
    chosen = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < part * 1_000_000).select("lang", "text")
    n_scripts = len(SCRIPTS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One row of counts per language: trigram buckets, then words per script.
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column(0).to_pylist()
            for begin, texts in blocks(batch.column(1)):
                for lang in set(langs[begin: begin + len(texts)]):
                    found = words([t for t, x in zip(texts, langs[begin:], strict=False) if x == lang])
                    buckets, _, scripts = trigrams(found)
                    total = totals.setdefault(lang, np.zeros(BUCKETS + n_scripts, np.int64))
                    total[:BUCKETS] += np.bincount(buckets, minlength=BUCKETS)
                    total[BUCKETS:] += [np.count_nonzero(scripts & (1 << k)) for k in range(n_scripts)]
        for lang, total in totals.items():
            some = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(some)), pa.array(some.astype(np.int32)),
                                              pa.array(total[some])], names=["lang", "bucket", "n"])

    summed = (chosen.mapInArrow(count, "lang string, bucket int, n bigint")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow())
    languages = sorted(sizes)
    counts = np.zeros((len(languages), BUCKETS + n_scripts))
    place = {lang: k for k, lang in enumerate(languages)}
    rows = [place[x] for x in summed["lang"].to_pylist()]
    counts[rows, summed["bucket"].to_numpy()] = summed["n"].to_numpy()
    smooth = counts[:, :BUCKETS] + 0.5
    scores = np.log(smooth / smooth.sum(axis=1, keepdims=True)).astype(np.float32)
    by_script = counts[:, BUCKETS:]
    used = by_script >= 0.01 * np.maximum(by_script.sum(axis=1, keepdims=True), 1)
    typical = (counts[:, :BUCKETS] * scores).sum(axis=1) / np.maximum(counts[:, :BUCKETS].sum(axis=1), 1)
    return Model(languages, scores, (used * (1 << np.arange(n_scripts))).sum(axis=1).astype(np.uint16), typical)


def word_scores(found: Words, model: Model) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Scores of each word per language, whether it has letters, and whether a language uses its script.

    Words without letters favour no language.
    """
    buckets, offsets, scripts = trigrams(found)
    scores = np.stack([np.add.reduceat(table[buckets], offsets) for table in model.scores], axis=1)
    possible = (scripts[:, None] & model.scripts) != 0
    used = possible.any(axis=1)
    possible |= ~used[:, None]
    scores = np.where(possible, scores, scores.min(axis=1, keepdims=True) - 2 * SWITCH_PENALTY)
    scores[scripts == 0] = 0
    return scores, scripts != 0, used


def best_path(scores: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The language of each word in the labelling of highest score, where each change costs ``penalty``."""
    best = int(scores.sum(axis=0).argmax())
    # A detour into another language gains at most its best run of words.  If no run gains more than
    # half of what a change costs, one language for the whole text is the best labelling.
    gain = np.cumsum(scores.astype(np.float64) - scores[:, [best]], axis=0)
    floor = np.minimum(np.minimum.accumulate(np.vstack((np.zeros(gain.shape[1]), gain[:-1])), axis=0), gain)
    if (gain - floor).max() <= penalty / 2:
        return np.full(len(scores), best)
    total, came = scores[0].astype(np.float64), np.empty(scores.shape, np.int16)
    stay = np.arange(scores.shape[1])
    for t in range(1, len(scores)):
        top = int(total.argmax())
        switch = total[top] - penalty > total
        came[t] = np.where(switch, top, stay)
        total = np.where(switch, total[top] - penalty, total) + scores[t]
    path = np.empty(len(scores), int)
    path[-1] = total.argmax()
    for t in range(len(scores) - 1, 0, -1):
        path[t - 1] = came[t, path[t]]
    return path


def is_known(path: np.ndarray, scores: np.ndarray, sizes: np.ndarray, used: np.ndarray, model: Model) -> bool:
    """Whether words with letters, labelled by ``path``, look like text in the learned languages.

    At least half of their bytes are in scripts that these use, and their
    trigrams are not much rarer than in the texts learned from.
    """
    total = sizes.sum()
    if not total or sizes[used].sum() * 2 < total:
        return False
    plain = sizes <= LONGEST_WORD
    total = sizes[plain].sum()
    gap = (model.typical[path] * sizes - scores[np.arange(len(path)), path])[plain].sum()
    return bool(gap <= SCORE_GAP * total + SHORT_GAP * np.sqrt(total))


def has_letter(text: bytes | None) -> bool:
    return text is not None and (_ASCII_LETTER.search(text) is not None or any(c.isalpha() for c in text.decode()))


def label(texts: list[bytes | None], model: Model) -> Iterator[tuple[str, float, list[dict], bool]]:
    """Per text its language, the share of its words' bytes in that language, its spans in words, and if it is known."""
    if not model.languages:
        yield from [(UNKNOWN, 0.0, [], False)] * len(texts)
        return
    found = words(texts)
    none = np.empty(0, bool)
    scores, letters, used = word_scores(found, model) if len(found.starts) else (np.empty((0, 1)), none, none)
    for text, begin, end in zip(texts, found.first[:-1], found.first[1:], strict=True):
        if not has_letter(text):
            yield UNKNOWN, 0.0, [], False
            continue
        path, has = best_path(scores[begin:end]), letters[begin:end]
        sizes = np.bincount(path, weights=found.lengths[begin:end], minlength=len(model.languages))
        cuts = [0, *(np.flatnonzero(np.diff(path)) + 1).tolist(), len(path)]
        yield (model.languages[int(sizes.argmax())], float(sizes.max() / sizes.sum()),
               [{"lang": model.languages[path[a]], "words": b - a} for a, b in zip(cuts, cuts[1:], strict=False)],
               is_known(path[has], scores[begin:end][has], found.lengths[begin:end][has], used[begin:end][has], model))


def with_languages(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (share of the text in that language), ``spans`` and ``known``.

    ``lang_pred`` is the closest of the learned languages; ``known`` is false
    if the text does not look like any of them.
    Only the text decides.  A text that is null or has no letter is ``und``
    with score 0 and no spans, and so is every text if no language was
    learned.  All rows are kept, and all columns but earlier ones of these
    four names; an empty table stays empty.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    span = T.StructType([T.StructField("lang", T.StringType()), T.StructField("words", T.IntegerType())])
    added = [("lang_pred", T.StringType(), pa.string()), ("score", T.DoubleType(), pa.float64()),
             ("spans", T.ArrayType(span), pa.list_(pa.struct([("lang", pa.string()), ("words", pa.int32())]))),
             ("known", T.BooleanType(), pa.bool_())]
    kept = docs.drop(*[name for name, _, _ in added])
    at = kept.columns.index(text)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row for _, texts in blocks(batch.column(at)) for row in label(texts, shared.value)]
            columns = [pa.array([row[k] for row in rows], kind) for k, (_, _, kind) in enumerate(added)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns],
                                             names=[*batch.schema.names, *[name for name, _, _ in added]])

    schema = T.StructType([*kept.schema, *[T.StructField(name, kind) for name, kind, _ in added]])
    return kept.mapInArrow(predict, schema)


def is_held_out(doc_id: str = "doc_id"):
    """A third of the documents, by id, from which nothing is learned."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def identify_document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of all documents, learned from the labelled ones that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    model = learn(docs.where(~is_held_out()).select("text", "lang"))
    return with_languages(docs.select("doc_id", is_held_out().alias("held_out"), "text"), model).select(
        "doc_id", "held_out", "lang_pred", "score", "spans")
