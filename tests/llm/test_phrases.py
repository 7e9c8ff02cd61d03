"""Collocations against a plain count of all phrases."""

import collections
import re

import numpy as np
import pytest

from shelfwise.llm import phrases
from shelfwise.llm.queries import table

LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})


def plain_collocations(rows, fewest, top):
    counts, sizes = collections.defaultdict(collections.Counter), collections.Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= fewest}
        inside = {p[i : i + k] for p, a in candidates.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if candidates.get(p[i : i + k]) == a}
        found = []
        for p, a in candidates.items():
            if p not in inside:
                score, k = min((1000 * a * sizes[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, rank, p.decode(), -a, left, right, sizes[lang], -s) for rank, (s, a, p, left, right) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("shards", [1, 3])
def test_phrases_match_a_plain_count(spark, shards):
    rng = np.random.default_rng(4)
    words = ["new", "York", "city", "hall", "é", "a", "a", "b"]
    rows = [("en", " ".join(rng.choice(words, rng.integers(0, 40)))) for _ in range(60)]
    # invented texts: phrases that never occur apart, breaks, other white space, repeated rows, no language
    rows += [("de", "one two three four five six. one two\tthree, four five;six")] * 9 + [(None, "New York x x x x x x x\nx x")] * 5 + [("und", "x x")] * 3
    rows += [(None, None), ("fr", ""), ("fr", " .\n, ")]
    docs = spark.createDataFrame([(*r, "extra") for r in rows], "lang string, text string, n string")
    got = phrases.collocations(docs, fewest=6, top=15, shards=shards)
    assert sorted(tuple(r) for r in got.collect()) == plain_collocations(rows, 6, 15)


def test_phrases_of_the_tables(spark, root):
    docs = table(spark, f"{root}/odd", "documents")
    got = phrases.collocations(docs, fewest=30, top=50)
    assert sorted(tuple(r) for r in got.collect()) == plain_collocations([(r.lang, r.text) for r in docs.collect()], 30, 50)


def test_crowded_slots_change_no_count():
    """A table whose slots other phrases filled early starts every phrase at one scan, whatever the shard."""
    rng = np.random.default_rng(5)
    words = rng.integers(1, 40, 3000).astype(np.uint64) * np.uint64(2)
    reached = rng.choice(np.array([0, 1, 2, 3, phrases.NEVER], np.uint8), 1 << 16)
    starts = {}
    for step in range(4):
        known = np.where(reached < step, reached, phrases.NEVER).astype(np.uint8)
        for _, _, keys, first in phrases.phrases(words, known):
            for key, start in zip(keys.tolist(), first.tolist(), strict=True):
                assert start <= step and starts.setdefault(key, start) == start


def test_no_documents(no_docs):
    assert phrases.collocations(no_docs).count() == 0
