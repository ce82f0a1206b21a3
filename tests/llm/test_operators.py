"""Text operators against brute force and hand-made rows. All texts and vectors are made up for the tests."""

import numpy as np

from mercato.llm import decontamination, near_duplicates, neighbours, url_filters


def words(seed: int, n: int) -> list[str]:
    return [f"w{i}" for i in np.random.default_rng(seed).integers(0, 5000, n)]


def test_registers_estimate_the_exact_similarity():
    a = np.arange(300) * 7919
    b = np.concatenate([a[:150], [5], a[151:], a[:40]])
    won = near_duplicates.signatures([near_duplicates.shingles(a), near_duplicates.shingles(b)], 8192)
    assert abs((won[0] == won[1]).mean() - near_duplicates.probability_jaccard(a, b)) < 0.03


def test_copies_and_near_copies_share_a_class(spark):
    text = words(1, 200)
    near = text[:100] + ["other"] + text[101:]
    rows = [(5, " ".join(text)), (3, " ".join(near)), (9, " ".join(text)), (4, " ".join(words(2, 200))),
            (7, None), (8, ""), (None, "alone in the world"), (4, " ".join(words(2, 200)))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    classes = {(r.doc_id, r.class_id) for r in near_duplicates.with_classes(docs).collect()}
    assert classes == {(5, 3), (3, 3), (9, 3), (4, 4), (7, 7), (8, 7), (None, None)}
    assert near_duplicates.with_classes(docs.limit(0)).count() == 0


def test_one_of_each_class_stays_with_or_without_ids(spark):
    a, b, c, d = (" ".join(words(seed, 100)) for seed in (11, 12, 13, 14))
    rows = [(None, a), (None, a), (None, a + " more"), (None, b), (6, b), (5, b), (5, b), (7, c), (7, d)]
    kept = near_duplicates.one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text[:200]) for r in kept) == sorted([(0, a[:200]), (5, b[:200]), (7, c[:200]), (7, d[:200])])


def test_passages_are_found_with_few_edits_only():
    passage = " ".join(words(3, 40))
    known = decontamination.indexed([(1, passage), (2, "short"), (3, " ".join(words(4, 300)))])
    inside = lambda t: [(f["item_id"], f["edits"]) for f in decontamination.found(t, known)]
    assert inside(f"before {passage.upper()}\n after") == [(1, 0)]
    assert inside("x" + passage[:50] + "??" + passage[51:]) == [(1, 2)]
    assert inside(" ".join(words(5, 400))) == [] and inside("") == []


def test_quotes_are_found_from_anywhere_in_an_item():
    long, short = " ".join(words(6, 200))[:800], " ".join(words(7, 100))[:390]
    known = decontamination.indexed([(1, long), (2, short)])
    inside = lambda t: [(f["item_id"], f["edits"]) for f in decontamination.found(f"{' '.join(words(8, 50))} {t} end", known)]
    assert inside(long[100:700]) == [(1, 0)]  # holds neither half of the item
    assert inside(short[45:345]) == [(2, 0)]
    assert inside(short[:195] + "?" * 20 + short[195:]) == [(2, 20)]  # too many edits for a part, not for the whole
    assert inside(long[300:400]) == []


def test_nearest_equal_a_full_search(spark):
    x = np.random.default_rng(0).normal(size=(400, 16))
    x[7] = x[8]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * 16), (None, x[0].tolist()), (902, [float("nan")] * 16)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(vectors, vectors.where("vec_id % 100 = 0"), 10).collect()
    right = 0
    for q in (0, 100, 200, 300):
        distance = np.sqrt(((x - x[q]) ** 2).sum(axis=1))
        distance[q] = np.inf
        right += len(set(np.lexsort((np.arange(400), distance))[:10]) & {r.vec_id for r in found if r.query_id == q})
    assert len(found) == 40 and right >= 36


def test_a_capture_is_judged_by_the_list_of_its_day(spark):
    entries = spark.sql("""SELECT * FROM VALUES ('bad.example', DATE'2024-02-01', 'spam'), ('bad.example', DATE'2024-03-01', NULL),
                           ('x.bad.example', DATE'2024-02-10', 'malware'), (NULL, DATE'2024-01-01', 'spam') e(domain, dated, category)""")
    captures = spark.sql("""SELECT * FROM VALUES (1, 'http://BAD.example/a', DATE'2024-01-31'), (2, 'http://bad.example:80/', DATE'2024-02-01'),
                            (3, 'https://www.x.bad.example', DATE'2024-02-20'), (4, 'http://bad.example', DATE'2024-03-01'),
                            (5, NULL, DATE'2024-02-02'), (6, 'http://notbad.example', DATE'2024-02-02') c(id, url, fetched)""")
    assert {r.id: r.category for r in url_filters.judged(captures, entries).collect()} == {
        1: None, 2: "spam", 3: "malware", 4: None, 5: None, 6: None}
