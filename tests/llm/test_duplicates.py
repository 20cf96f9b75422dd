"""Near-duplicates, repeated passages, benchmark leaks and components against brute force on small invented texts."""

import hashlib
import itertools
import random
from collections import Counter

from riverflow.llm import components, decontamination, repeated_passages, simhash_dedup

TEXTS = "doc_id long, text string"


def smallest_reachable(nodes, linked):
    group = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group


def test_passages_without_spaces_are_found(spark):
    item = "河流的水位在春季融雪时迅速上升，随后逐渐回落到正常范围。"
    docs = spark.createDataFrame([(1, f"今天的新闻报道说{item}请注意安全。"), (2, "这是一篇关于山区天气和道路情况的普通文章，没有别的内容。")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item)], "item_id long, text string")
    assert [r["doc_id"] for r in decontamination.find_leaks(docs, benchmark).collect()] == [1]


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 120)] + [(7, 7), (200, 201), (201, 200)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {tuple(r) for r in found.collect()} == \
        {(i, 0) for i in range(21)} | {(i, 100) for i in range(100, 120)} | {(200, 200), (201, 200)}


def test_simhash_groups_equal_brute_force(spark):
    draw = random.Random(3)
    rows = [(1, None), (2, ""), (3, " \t"), (4, "One two"), (5, "one  TWO"), (5, "one  TWO"), (6, "É a b"), (7, "é a b")]
    long = [draw.choice("abcdefgh") * 3 for _ in range(400)]
    for i in range(10, 40):
        words = list(long)
        words[draw.randrange(400)] = f"new{i}"
        rows.append((i, " ".join(words)))
    found = simhash_dedup.near_duplicates(spark.createDataFrame(rows, TEXTS)).collect()
    prints = {i: simhash_dedup.simhash(t) for i, t in rows}
    close = smallest_reachable(sorted(prints), lambda a, b: bin((prints[a] ^ prints[b]) & (1 << 64) - 1).count("1") <= 2)
    assert sorted((r["doc_id"], r["component_id"]) for r in found) == sorted((i, close[i]) for i, _ in rows)
    assert close[3] == 1 and close[5] == 4 and close[7] == 7 and len({close[i] for i in range(10, 40)}) < 30


def test_one_document_of_each_group_stays(spark):
    rows = [(2, "a b c d", 1), (1, "A b c  d", 2), (1, "A b c  d", 2), (3, "other words here", 3), (None, "no id", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int")
    kept = simhash_dedup.one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r["fingerprint"] for r in kept.collect()) == [2, 3, 4]


def test_repeats_equal_brute_force_over_several_batches(spark):
    draw = random.Random(4)
    length, gram = 30, 10
    shared_parts = ["".join(draw.choice("abc é") for _ in range(n)) for n in (29, 31, 60, 200)]
    texts = [None, "", "x" * 200, shared_parts[2], shared_parts[2]]
    for _ in range(60):
        texts.append("".join(draw.choice(shared_parts) if draw.random() < 0.4 else
                             "".join(draw.choice("defgh ü") for _ in range(draw.randint(1, 80))) for _ in range(4)))
    rows = list(enumerate(texts)) + [(5, texts[5]), (5, "same id, other text")]
    docs = spark.createDataFrame(rows, TEXTS)
    levels = []
    for part in range(3):
        levels = repeated_passages.add_batch(docs.where(f"doc_id % 3 = {part}"), levels, length, gram)
    found = repeated_passages.remove_repeats(docs, levels, length).collect()

    data = [(i, (t or "").encode()) for i, t in rows]
    starts = Counter(t[j:j + length] for _, t in data for j in range(len(t) - length + 1))
    expected = []
    for i, t in data:
        gone = set()
        for j in range(len(t) - length + 1):
            if starts[t[j:j + length]] > 1:
                gone.update(range(j, j + length))
        rest = bytes(b for j, b in enumerate(t) if j not in gone)
        expected.append((i, len(t), len(gone), sum(j - 1 not in gone for j in gone), hashlib.sha256(rest).hexdigest()))
    assert sorted(map(tuple, found)) == sorted(expected)
    assert len(levels) < 3
    newest = repeated_passages.remove_repeats(docs.where("doc_id % 3 = 2"), levels, length).collect()
    assert sorted(map(tuple, newest)) == sorted(row for row in expected if row[0] % 3 == 2)


def test_leaks_tolerate_substitutions_and_leave_clean_texts(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma"
    words = item.split()
    words[4], words[11] = "CHANGED", "replaced"
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "too short"), (4, item)], "item_id long, text string")
    docs = spark.createDataFrame(
        [(10, "before, " + item.upper() + "! after"), (11, "so " + " ".join(words)), (12, " ".join(words[:6])),
         (13, None), (14, ""), (15, "too short"), (16, "entirely different words " * 50)], TEXTS)
    found = decontamination.find_leaks(docs, benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"], r["doc_word"], r["words"], r["agreeing"]) for r in found) == \
        [(10, 1, 1, 18, 18), (10, 4, 1, 18, 18), (11, 1, 1, 18, 16), (11, 4, 1, 18, 16)]
    assert [r["doc_id"] for r in decontamination.without_leaks(docs, benchmark).collect()] == [12, 13, 14, 15, 16]
    assert decontamination.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_passages_are_found_wherever_words_were_replaced():
    for n, replaced in ((12, 1), (12, 2), (15, 3), (16, 3), (20, 4)):
        item = [f"word{i}" for i in range(n)]
        block = decontamination.BenchmarkBlock([1], [" ".join(item)])
        for places in itertools.combinations(range(n), replaced):
            words = ["other" if i in places else w for i, w in enumerate(item)]
            found = block.matches(" ".join(["before", *words, "after"]))
            assert found and found[0]["words"] >= decontamination.MIN_WORDS, places
            assert found[0]["agreeing"] >= decontamination.MIN_SHARE * found[0]["words"]
    item = [f"word{i}" for i in range(12)]
    block = decontamination.BenchmarkBlock([1], [" ".join(item)])
    assert not block.matches(" ".join(item[:9] + ["other"] * 3))


def test_short_items_are_found_whole_wherever_words_were_replaced():
    filler = "some other words stand around it here"
    for n in range(3, 12):
        words = [f"w{i}" for i in range(n)]
        block = decontamination.BenchmarkBlock([1], [" ".join(words)])
        allowed = n // 5 if n > 5 else 0
        for k in range(4):
            for places in itertools.combinations(range(n), k):
                text = " ".join("new" if i in places else w for i, w in enumerate(words))
                assert bool(block.matches(f"{filler} {text} {filler}")) == (n >= 5 and k <= allowed), (n, places)
        assert not block.matches(f"{filler} {' '.join(words[:-2])}")


def test_seeds_hit_every_pair_of_substitutions():
    n = decontamination.MIN_WORDS
    for a in range(n):
        for b in range(n):
            assert any(all(s + i not in (a, b) for i, used in enumerate(seed) if used == "1")
                       for seed in decontamination.SEEDS for s in range(n - len(seed) + 1))
