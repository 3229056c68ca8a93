import random

from tests.llm.tables import ODD, documents, prose
from wattgrid.llm import decontamination


def greedy_tiles(doc, item, least=5):
    """Words of ``item`` in greedy tiles: all starts are tried again for each tile."""
    in_doc, in_item = [False] * len(doc), [False] * len(item)
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for d in range(len(doc)):
                n = 0
                while (i + n < len(item) and d + n < len(doc) and item[i + n] == doc[d + n]
                       and not in_item[i + n] and not in_doc[d + n]):
                    n += 1
                best = max(best, (n, i, d))
        n, i, d = best
        if n < least:
            return sum(in_item)
        in_item[i:i + n], in_doc[d:d + n] = [True] * n, [True] * n


def test_coverage_equals_plain_greedy_tiling_of_reordered_passages():
    draw = random.Random(2)
    for case in range(60):
        item = [f"w{k}" for k in range(draw.randrange(10, 50))]
        cuts = sorted(draw.sample(range(1, len(item)), 3))
        parts = [item[a:b] for a, b in zip([0, *cuts], [*cuts, len(item)], strict=True)]
        draw.shuffle(parts)
        doc = [w for p in parts[: draw.randrange(1, 5)] for w in [*p, *prose(case, draw.randrange(4))]]
        items = decontamination.index_items([7], [" ".join(item).encode()], 1e-9)
        found = list(decontamination.leaks([" ".join(doc).encode()], items, 1e-9))
        covered = greedy_tiles(doc, item)
        assert [(t, i, round(c * len(item))) for t, i, c in found] == ([(0, 0, covered)] if covered else [])


def test_documents_with_benchmark_items_are_found(spark):
    item, other = prose("item", 40), prose("other", 40)
    docs = documents(spark, ODD + [
        (100, " ".join(prose(1, 50) + item + prose(2, 50))), (101, " ".join(item[20:] + prose(3, 9) + item[:20]).upper()),
        (102, " ".join(prose(4, 50) + item[:12] + prose(5, 50))), (103, " ".join(item + other)), (104, " ".join(prose(6, 90)))])
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(other)), (3, None), (4, ""), (5, "one short line")],
                                      "item_id bigint, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert found == {(6, 5), (100, 1), (101, 1), (103, 1), (103, 2)}
    kept = decontamination.without_leaks(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect() if (r["doc_id"] or 0) >= 100) == [102, 104]
    # Both rows of document 6 consist of the short item.
    assert kept.count() == len(ODD)


def test_common_prompts_change_no_result(monkeypatch):
    # Items that begin with one prompt: some go on by themselves, some are little more than the prompt.
    draw, prompt = random.Random(3), prose("prompt", 20)
    items = [prompt + prose(f"own{k}", 18 if k % 3 else 4) for k in range(120)]
    texts = [" ".join(prose(k, 30) + draw.choice([prompt, [], items[k][5:], items[k]]) + items[-k][-12:] + prose(-k, 9)).encode()
             for k in range(100)]
    found = []
    for common in (50, 10_000):
        monkeypatch.setattr(decontamination, "COMMON", common)
        block = decontamination.index_items(list(range(120)), [" ".join(i).encode() for i in items], 0.75)
        found.append(sorted(decontamination.leaks(texts, block, 0.75)))
        assert (len(block.seeds) < len(block.windows)) == (common == 50)
    assert found[0] == found[1] and len(found[0]) > 1000


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], "item_id bigint, text string")
    assert decontamination.find_leaks(documents(spark, ODD), nothing).count() == 0
    assert decontamination.without_leaks(documents(spark, ODD), nothing).count() == len(ODD)
    some = spark.createDataFrame([(1, " ".join(prose(1, 20)))], "item_id bigint, text string")
    assert decontamination.find_leaks(documents(spark, []), some).count() == 0
