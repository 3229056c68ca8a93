"""Small document tables for the tests; all texts are made up."""

import random

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def documents(spark, rows):
    """Documents from (doc_id, text) or (doc_id, text, lang, source)."""
    full = [(*r, *("en", "web")[len(r) - 2:])[:4] for r in rows]
    return spark.createDataFrame([(*r, None if r[1] is None else len(r[1])) for r in full], COLUMNS)


def prose(seed, n, vocabulary=500):
    """``n`` made-up words."""
    draw = random.Random(seed)
    return [f"{'bcdfglmnprst'[k % 12]}{'aeiou'[k % 5]}{k}n" for k in (draw.randrange(vocabulary) for _ in range(n))]


# Null, empty and blank texts, symbols only, a very long text, repeated rows, one id with two texts, null keys.
ODD = [
    (1, None, None, None), (2, "", "en", "web"), (3, " \n\t ", "en", "web"), (4, "!!! ... ---", None, "web"),
    (5, " ".join(prose(5, 60_000)), "en", None), (6, "one short line", "en", "web"), (6, "one short line", "en", "web"),
    (7, "first text of seven", "en", "web"), (7, "second text of seven", "en", "web"),
    (None, "a text without an id", "en", "web"), (8, "    ﻿ café \U0001f600 \x00", "en", "web"),
]
