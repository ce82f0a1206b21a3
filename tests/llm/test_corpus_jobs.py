"""Corpus jobs over small tables. All texts, credentials and labels are made up for the tests."""

import base64
import gzip
import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

import corpus_pipeline
from mercato.llm import mixing, quality, secrets, sharding, toxicity, warc

GOOD, BAD = "river stone morning garden letter window quiet travel".split(), "click winner prize casino bonus cheap offer deal".split()


def write(df, folder, name):
    df.write.parquet(f"{folder}/{name}.parquet")


def sentence(seed: int, of: list[str], n: int = 40) -> str:
    return " ".join(np.random.default_rng(seed).choice(of, n))


def test_archives_give_back_every_page(spark, tmp_path):
    html = {1: "<p>é\r\n\r\nWARC/1.1</p>", 2: None, 3: "", 4: "x" * 300_000, 5: "<p>é\r\n\r\nWARC/1.1</p>", 6: "alone"}
    write(spark.createDataFrame([(i, f"http://a.example/{i}\n", h) for i, h in html.items()],
                                "page_id long, url string, html string"), tmp_path, "pages")
    found = {r.page_id: tuple(r)[1:] for r in warc.archive_pages(spark, str(tmp_path)).collect()}
    last = {h or "": i for i, h in html.items()}
    for i, h in html.items():
        data, refers = (h or "").encode(), last[h or ""]
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert found[i] == (len(data), digest, *(("response", None) if refers == i else ("revisit", refers)))
    assert len(found) == len(html)


def test_archives_filter_by_header_and_keep_payloads(spark, tmp_path):
    records = spark.createDataFrame([("a", None, None, b"\x00\r\n\r\n\xff"), ("b", "u", "a", None)],
                                    "record_id string, target_uri string, refers_to string, payload binary")
    warc.write_archives(records, f"file://{tmp_path}/archives")
    read = warc.read_archives(spark, f"file://{tmp_path}/archives")
    assert [bytes(r.payload) for r in read.where("record_type = 'response'").collect()] == [b"\x00\r\n\r\n\xff"]
    assert [r.record_id for r in read.where("refers_to = 'a'").collect()] == ["b"]


def test_foreign_archives_are_measured_on_their_payloads(spark, tmp_path):
    def record(kind, block):
        head = f"WARC/1.0\r\nWARC-Type: response\r\nWARC-Payload-Digest: sha1:WRONG\r\nContent-Type: {kind}\r\nContent-Length: {len(block)}\r\n\r\n"
        return gzip.compress(head.encode() + block + b"\r\n\r\n")

    blocks = [("application/http", b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\nhello"), ("text/plain", b"plain"), ("application/http", b"bare"), ("text/plain", b"")]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(record(*b) for b in blocks))
    found = warc.read_archives(spark, str(tmp_path)).collect()
    assert [bytes(r.payload) for r in found] == [b"hello", b"plain", b"bare", b""]
    assert [(r.payload_bytes, r.stored_bytes, r.payload_digest) for r in found] == [(n, n, "WRONG") for n in (5, 5, 4, 0)]
    assert [r.stored_digest for r in found] == [warc.payload_digest(bytes(r.payload)) for r in found]


def test_a_damaged_payload_is_an_error(spark, tmp_path):
    records = spark.createDataFrame([("a", None, None, np.random.default_rng(0).bytes(20_000))], "record_id string, target_uri string, refers_to string, payload binary")
    warc.write_archives(records, str(tmp_path))
    file, = tmp_path.glob("*.warc.gz")
    data = bytearray(file.read_bytes())
    data[-8] ^= 1  # the checksum of the content
    file.write_bytes(data)
    assert warc.read_archives(spark, str(tmp_path), "record_id string").count() == 1
    with pytest.raises(Exception, match="incorrect data check"):
        warc.read_archives(spark, str(tmp_path), "stored_digest string").collect()


def test_no_pages_give_no_records(spark, tmp_path):
    write(spark.createDataFrame([], "page_id long, url string, html string"), tmp_path, "pages")
    assert warc.archive_pages(spark, str(tmp_path)).count() == 0


def test_shards_are_even_and_do_not_depend_on_partitions(spark):
    rows = [(i, f"t{i}", 0) for i in range(95)] + [(None, None, 1)] * 3 + [(7, "t7", 0)] * 5
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int")
    placed = sharding.shuffled_shards(docs, 10).collect()
    slots = defaultdict(list)
    for r in placed:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len(slots) == 10 and {len(s) for s in slots.values()} <= {10, 11}
    again = sharding.shuffled_shards(docs.repartition(7, "text"), 10).collect()
    assert Counter(map(str, placed)) == Counter(map(str, again))
    assert [r.doc_id for r in sorted(placed, key=lambda r: (r.shard, r.slot))] != sorted((r[0] for r in rows), key=str)
    assert sharding.shuffled_shards(docs.limit(0), 10).count() == 0


def test_secrets_equal_a_scan_by_regular_expressions(spark, tmp_path):
    access, key = "AKIA" + "ABCD1234" * 2, "aB3/" * 10  # made up
    texts = {1: f"é😀 Password = 'hunter22x' token:abc api_key={'0f' * 14}", 2: f"{access} then {key} at https://s.example:1/x",
             3: f"{key} far from {'- ' * 400}{access}", 4: None, 5: "", 6: "AKIASHORT secret: 12345 " + "ab12" * 6, 7: "token=abcdef " * 500}
    write(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), tmp_path, "documents")
    found = {r.doc_id: r for r in secrets.document_secrets(spark, str(tmp_path)).collect()}
    assign = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    for i, text in texts.items():
        text = text or ""
        spans = [(m.start(), 0, m.end(), "assign") for m in assign.finditer(text) if len(m[2]) >= 6]
        spans += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        spans += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        listed = ",".join(f"{k}:{a}:{b}" for a, _, b, k in sorted(spans))
        assert found[i].base_sha256 == hashlib.sha256(listed.encode()).hexdigest(), i
        assert (found[i].n_assign, found[i].n_access, found[i].n_hex) == tuple(sum(s[1] == k for s in spans) for k in range(3))
    at = texts[2].index(key)
    assert f"key:{at}:{at + 40}" in found[2].spans and "endpoint" in found[2].spans
    assert "key" not in found[3].spans


def test_keys_after_an_equals_sign_are_secrets(spark, tmp_path):
    access, key = "AKIA" + "ABCD1234" * 2, "aB3/" * 10  # made up for the test
    lines = f"AWS_ACCESS_KEY_ID={access}\nAWS_SECRET_ACCESS_KEY={key}\n"
    rows = [(1, lines), (2, f"AWS_SECRET_ACCESS_KEY={key}"), (3, f"{access} digest={key}=")]
    write(spark.createDataFrame(rows, "doc_id long, text string"), tmp_path, "documents")
    spans = {r.doc_id: r.spans for r in secrets.document_secrets(spark, str(tmp_path)).collect()}
    at = lines.index(key)
    assert f"key:{at}:{at + 40}" in spans[1].split(",")
    assert "key" not in spans[2] and "key" not in spans[3]


@pytest.mark.parametrize("module, label, score", [(quality, "quality", quality.with_quality), (toxicity, "toxic", toxicity.with_toxicity)])
def test_unseen_texts_are_told_apart(spark, module, label, score):
    rows = [(i, sentence(i, GOOD if i % 2 else BAD), i % 2) for i in range(240)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(900, None), (901, ""), (None, "river")], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] < 160], f"doc_id long, {label} int")
    found = {r.doc_id: r.score for r in score(docs, labels).collect()}
    right = [(found[i] >= 0.5) == bool(i % 2) for i in range(160, 240)]
    assert sum(right) >= 76 and all(0 <= s <= 1 for s in found.values()) and found[900] == found[901]
    assert {r.score for r in score(docs, labels.where(f"{label} = 1")).collect()} == {1.0}


def test_a_mix_comes_near_its_targets(spark):
    rng = np.random.default_rng(1)
    rows = [(i, s, int(rng.integers(0, 90))) for i, s in enumerate(["a"] * 100 + ["b"] * 900 + ["c"] * 500 + [None] * 300)] + [(5, "a", 3)] * 9
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    mixed = mixing.mixed(docs).collect()
    sizes = Counter()
    for r in rows:
        sizes[r[1]] += r[2]
    # By weights 5, 2, 1, 5 the first source would exceed three times its size, and its excess is shared again.
    rest = sum(sizes.values()) - 3 * sizes["a"]
    targets = {"a": 3 * sizes["a"], "b": rest * 2 / 8, "c": rest / 8, None: rest * 5 / 8}
    if targets[None] > 3 * sizes[None]:
        rest -= 3 * sizes[None]
        targets = {"a": 3 * sizes["a"], "b": rest * 2 / 3, "c": rest / 3, None: 3 * sizes[None]}
    taken = Counter()
    for r in mixed:
        taken[r.source] += r.copies * r.size
        assert r.target == pytest.approx(targets[r.source]) and 0 <= r.copies <= 3
    assert all(abs(taken[s] - t) <= 0.03 * t + 90 for s, t in targets.items())
    again = mixing.mixed(docs.repartition(5, "doc_id")).collect()
    assert Counter(map(str, mixed)) == Counter(map(str, again)) and mixing.mixed(docs.limit(0)).count() == 0


def test_the_pipeline_drops_bad_repeated_and_leaked_documents(spark, tmp_path):
    names = [f"{a}{b}" for a in GOOD for b in GOOD]
    rows = [(i, sentence(i, names if i % 4 else BAD, 60), "web", "en") for i in range(200)]
    passage = sentence(5000, names, 50)
    rows += [(1000, rows[1][1], "web", "en"), (1001, f"{sentence(6000, names)} {passage} end", None, None)]
    write(spark.createDataFrame(rows, "doc_id long, text string, source string, lang string"), tmp_path, "documents")
    write(spark.createDataFrame([(r[0], int(r[0] % 4 > 0)) for r in rows[:200]], "doc_id long, quality int"), tmp_path, "labels")
    write(spark.createDataFrame([(1, passage)], "item_id long, text string"), tmp_path, "benchmark")
    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in result} == {i for i in range(200) if i % 4}
    assert {"doc_id", "text", "source", "lang", "shard", "slot"} == set(result[0].asDict())
