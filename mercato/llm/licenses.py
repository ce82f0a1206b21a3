"""Licence notices in texts, by an exact set-similarity join between notices and blocks of text.

A text is cut into blocks that overlap by half, each twice as long as the longest notice. A block matches a notice if it
holds a given share of the notice's words. The words are ordered by how often the whole corpus uses them, rarest first. To
share enough words, a notice and a block must have one of their first words in common (prefix filter), the block must be long
enough (length filter), and enough words must follow the shared one on both sides (position filter). Only pairs that pass are counted.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import repeat
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.sources.tables import read_table

CONTAINMENT = 0.9
#: Runs of ASCII letters and digits and of all other characters beyond ASCII, in texts whose A to Z are lower-cased.
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


class Notice(NamedTuple):
    """A text that tells of a licence; the words of a ``phrase`` must follow each other."""

    label: str
    text: str
    phrase: bool = False


#: Phrases that name a licence, and the usual notices by which authors apply one.
NOTICES = (
    Notice("mit", "MIT License", True),
    Notice("apache", "Apache License", True),
    Notice("gpl", "General Public License", True),
    Notice("mit", "Released under the MIT License"),
    Notice("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    Notice("apache", "Licensed under the Apache License, Version 2.0"),
    Notice("gpl", "This work is licensed under the GNU General Public License, version 3"),
    Notice("gpl", "you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    Notice("lgpl", "under the terms of the GNU Lesser General Public License"),
    Notice("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    Notice("cc-by", "licensed under a Creative Commons Attribution 4.0 International License"),
    Notice("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    Notice("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    Notice("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee"),
    Notice("unlicense", "This is free and unencumbered software released into the public domain"),
)


def words_of(text: bytes) -> list[bytes]:
    return _WORD.findall(text.lower())


class NoticeIndex:
    """The notices' rarest words, ready to meet blocks of text. ``frequency`` says how often the corpus uses a word."""

    def __init__(self, notices: Sequence[Notice], containment: float, frequency: dict[bytes, int]) -> None:
        texts = [words_of(n.text.encode()) for n in notices]
        self.half = max(map(len, texts))
        order = sorted(set().union(*texts), key=lambda w: (frequency.get(w, 0), w))
        self.rank = {w: i for i, w in enumerate(order)}
        self.notices = notices
        self.spelled = [np.array([self.rank[w] for w in t]) for t in texts]
        self.sets = [sorted({self.rank[w] for w in t}) for t in texts]
        self.needed = [len(s) if n.phrase else ceil(containment * len(s) - 1e-9) for n, s in zip(notices, self.sets)]
        self.prefixes = defaultdict(list)
        for t, (words, needed) in enumerate(zip(self.sets, self.needed)):
            for at, word in enumerate(words[:len(words) - needed + 1]):
                self.prefixes[word].append((t, at))
        self.first = np.zeros(len(order) + 1, bool)  # its last entry stands for all words of no notice
        self.first[list(self.prefixes)] = True

    def matches(self, block: list[int]) -> Iterator[tuple[int, float]]:
        """The notices that the sorted distinct words of a block contain, with the share of words found."""
        met, held = set(), set(block)
        for at, word in enumerate(block):
            for t, place in self.prefixes.get(word, ()):
                words, needed = self.sets[t], self.needed[t]
                if t in met or len(block) < needed or at > len(block) - needed:
                    continue
                met.add(t)
                if min(len(words) - place, len(block) - at) >= needed:
                    shared = len(held.intersection(words))
                    if shared >= needed:
                        yield t, shared / len(words)

    def found(self, text: bytes) -> tuple[int, list[dict]]:
        """The number of words, and every match with its first word: of the phrase itself, or of the block."""
        words = words_of(text)
        ranks = np.fromiter(map(self.rank.get, words, repeat(-1)), np.int64, len(words))
        blocks, out = np.flatnonzero(self.first[ranks]) // self.half, []
        for block in sorted({b for b in np.concatenate([blocks, blocks - 1]).tolist() if b >= 0}):
            start = block * self.half
            part = ranks[start:start + 2 * self.half]
            for t, share in self.matches(sorted(set(part.tolist()) - {-1})):
                starts = [start]
                if self.notices[t].phrase:
                    spelled = self.spelled[t]
                    last = min(self.half, len(part) - len(spelled) + 1)  # later ones start in the next block
                    starts = [start + i for i in range(last) if (part[i:i + len(spelled)] == spelled).all()]
                out += [{"label": self.notices[t].label, "word": s, "containment": share, "phrase": self.notices[t].phrase}
                        for s in starts]
        return len(words), out


def word_frequencies(docs: DataFrame, words: set[bytes]) -> dict[bytes, int]:
    """How often the texts use each of ``words``."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0).cast(pa.binary()).to_pylist():
                total.update(filter(words.__contains__, words_of(text or b"")))
        yield pa.RecordBatch.from_pydict({"word": pa.array(list(total), pa.binary()), "n": pa.array(list(total.values()), pa.int64())})

    counts = docs.select("text").mapInArrow(counted, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(r["word"]): r["n"] for r in counts.collect()}  # one row at most for each word of the notices


def with_licenses(docs: DataFrame, notices: Sequence[Notice] = NOTICES, containment: float = CONTAINMENT) -> DataFrame:
    """``docs`` with ``n_words`` and ``licenses``, all matches of ``notices`` in each whole text.

    A match has the notice's label, its first word (from 0), the share of the notice's words found and whether it is a phrase. A
    phrase gives one match for each of its places; another notice gives one for every block that holds at
    least ``containment`` of its words, with the block's first word. A null text is an empty one. Columns named n_words or licenses are
    replaced. The notices are part of the code that travels to the executors, so they should be a list that a person can keep.
    """
    vocabulary = {w for n in notices for w in words_of(n.text.encode())}
    index = NoticeIndex(notices, containment, word_frequencies(docs, vocabulary))
    match = pa.struct([("label", pa.string()), ("word", pa.int64()), ("containment", pa.float64()), ("phrase", pa.bool_())])

    @F.arrow_udf("n_words bigint, licenses array<struct<label: string, word: bigint, containment: double, phrase: boolean>>")
    def searched(texts: pa.Array) -> pa.Array:
        found = [index.found(t or b"") for t in texts.cast(pa.binary()).to_pylist()]
        return pa.StructArray.from_arrays([pa.array([n for n, _ in found], pa.int64()), pa.array([m for _, m in found], pa.list_(match))],
                                          ["n_words", "licenses"])

    return docs.withColumn("_found", searched("text")).select(
        *[F.col(f"`{c}`") for c in docs.columns if c not in ("n_words", "licenses")], "_found.n_words", "_found.licenses")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, the places of phrases that name a licence, and the labels of all notices found."""
    docs = with_licenses(read_table(spark, folder, "documents").select("doc_id", "text"))
    base = F.filter("licenses", lambda m: m["phrase"])
    places = F.transform(base, lambda m: m["word"])
    share = F.array_max(F.transform("licenses", lambda m: m["containment"]))

    def labels(matches):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")

    return docs.select("doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(places).alias("first_word"),
                       F.array_max(places).alias("last_word"), labels(base).alias("base_labels"),
                       labels(F.col("licenses")).alias("labels"), F.coalesce(share, F.lit(0.0)).alias("score"))
