"""Licence notices in texts against counting every block by hand. All texts are made up for the tests."""

import random
import re

from mercato.llm.licenses import CONTAINMENT, NOTICES, Notice, document_licenses, with_licenses


def words_of(text: str) -> list[str]:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def all_matches(words: list[str], notices=NOTICES) -> list[tuple]:
    half = max(len(words_of(n.text)) for n in notices)
    found = []
    for notice in notices:
        spelled = words_of(notice.text)
        if notice.phrase:
            found += [(notice.label, i, 1.0, True) for i in range(len(words)) if words[i:i + len(spelled)] == spelled]
        else:
            for start in range(0, len(words), half):
                share = len(set(spelled) & set(words[start:start + 2 * half])) / len(set(spelled))
                if share >= CONTAINMENT:
                    found.append((notice.label, start, share, False))
    return sorted(found)


def test_matches_equal_a_count_of_every_block(spark):
    random_ = random.Random(0)
    vocabulary = sorted({w for n in NOTICES for w in words_of(n.text)})
    texts = []
    for _ in range(600):
        parts = []
        for _ in range(random_.randrange(7)):
            notice = random_.choice(NOTICES).text.split(" ")
            if random_.random() < 0.4:
                notice.pop(random_.randrange(len(notice)))
            parts += random_.choice([notice, random_.choices(vocabulary, k=20), ["É", "other"] * random_.randrange(30)])
        texts.append(random_.choice([" ", "\n", ", "]).join(parts))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    for row in with_licenses(docs).collect():
        words = words_of(texts[row.doc_id])
        assert row.n_words == len(words)
        assert sorted(tuple(m) for m in row.licenses) == all_matches(words)


def test_documents_with_odd_texts(spark, tmp_path):
    long = "word " * 60_000 + "the MIT\tlicense. Mit License"
    rows = [(1, None), (2, ""), (3, "Under the APACHE licenſe"), (4, long), (4, long), (None, "Licensed under CC BY-NC 4.0."),
            (6, "KMIT License")]  # a Kelvin sign is no K
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = sorted((tuple(r) for r in document_licenses(spark, str(tmp_path)).collect()), key=lambda r: r[0] or 0)
    assert found == [
        (None, 7, 0, None, None, "", "cc-by-nc", 1.0), (1, 0, 0, None, None, "", "", 0.0), (2, 0, 0, None, None, "", "", 0.0),
        (3, 4, 0, None, None, "", "", 0.0), *[(4, 60_005, 2, 60_001, 60_003, "mit", "mit", 1.0)] * 2,
        (6, 2, 0, None, None, "", "", 0.0)]


def test_own_notices_empty_tables_and_clashing_columns(spark):
    docs = spark.createDataFrame([("gone with the wind", 5)], "text string, n_words int")
    own = [Notice("film", "Gone with the Wind"), Notice("wind", "wind", True)]
    row = with_licenses(docs, own).first()
    assert row.n_words == 4 and {m.label for m in row.licenses} == {"film", "wind"}
    assert with_licenses(docs.limit(0), own).count() == 0
