import random

from pyspark.sql import functions as F

from tests.llm.tables import ODD, documents, prose
from wattgrid.llm import near_duplicates


def exact_groups(rows):
    """The smallest id each row is linked with, by comparing all pairs."""
    def shingles(text):
        found = (text or "").lower().split()
        return {tuple(found[k:k + 5]) for k in range(len(found) - 4)} if len(found) >= 5 else {tuple(found)} - {()}

    sets = {i: shingles(t) for i, t in rows}
    group = {i: i for i in sets}
    for i in sorted(sets):
        for j in sorted(sets):
            common = len(sets[i] & sets[j])
            if j < i and common and 100 * common >= 75 * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return group, {i: len(s) for i, s in sets.items()}


def test_groups_equal_a_comparison_of_all_pairs(spark):
    draw, rows, shared = random.Random(3), [], prose("shared", 80)
    for family in range(60):
        base = prose(family, draw.choice([3, 8, 30, 120, 400]))
        for _ in range(draw.choice([1, 1, 2, 5])):
            words = list(base)
            for _ in range(draw.randrange(1 + len(words) // 30)):
                words[draw.randrange(len(words))] = f"new{draw.random()}"
            # Many texts contain one passage, which alone makes no two of them alike.
            rows.append((len(rows), " ".join(words + (shared if family % 2 else []))))
    chain = prose("chain", 200)
    for k in range(12):
        rows.append((len(rows), " ".join(chain[10 * k: 10 * k + 90])))
    group, sizes = exact_groups(rows)
    found = near_duplicates.group_near_duplicates(documents(spark, rows)).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == group
    assert {r["doc_id"]: r["n_shingles"] for r in found} == sizes
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)


def test_variants_of_one_text_that_are_just_alike_enough(spark):
    draw, base, rows = random.Random(5), prose("form", 150), []
    for k in range(250):
        words = list(base)
        # Each has a few changes; some changes are common to many texts.
        for at in draw.sample(range(150), draw.choice([3, 4, 5])):
            words[at] = f"new{at}" if draw.random() < 0.5 else f"own{k}"
        rows.append((k, " ".join(words)))
    group, _ = exact_groups(rows)
    assert 5 < len(set(group.values())) < 245
    found = near_duplicates.group_near_duplicates(documents(spark, rows)).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == group


def test_odd_rows_and_an_empty_table(spark):
    docs = documents(spark, ODD).withColumns({"node": F.lit("own"), "row": F.lit(1), "text_key": F.lit(None)})
    found = near_duplicates.group_near_duplicates(docs).collect()
    assert len(found) == len(ODD)
    assert all(r["component_id"] == r["doc_id"] for r in found)
    kept = near_duplicates.one_per_group(docs)
    # Only the repeated row goes.
    assert kept.columns == docs.columns and kept.count() == len(ODD) - 1
    assert near_duplicates.one_per_group(documents(spark, [])).count() == 0
    assert near_duplicates.group_near_duplicates(documents(spark, [])).count() == 0
