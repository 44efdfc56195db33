"""Phrase mining against counts of every phrase in plain Python. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from dxflow.llm import phrases

COLUMNS = "doc_id long, text string, lang string, phrase string, n string, w0 string"


def strongest(texts: list[tuple[str | None, str | None]], longest: int, least: int, top: int) -> set[tuple]:
    counts = defaultdict(Counter)
    for lang, text in texts:
        count = counts[lang or "und"]
        for piece in re.split("[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            count[""] += len(words)
            count.update(" ".join(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    out = set()
    for lang, count in counts.items():
        candidates = {phrase: a for phrase, a in count.items() if a >= least and " " in phrase}
        rows = []
        for phrase, a in candidates.items():
            if any(f" {phrase} " in f" {other} " and other != phrase and 2 * n >= a for other, n in candidates.items()):
                continue
            words = phrase.split(" ")
            cuts = [(count[" ".join(words[:k])], count[" ".join(words[k:])], k) for k in range(1, len(words))]
            score, _k, l, r = min((1_000_000 * a * a // (l * r), k, l, r) for l, r, k in cuts)
            rows.append((-score, -a, phrase.encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(rows)[:top], start=1):
            out.add((lang, rank, phrase.decode(), -a, l, r, count[""], -score))
    return out


@pytest.mark.parametrize(("longest", "range_bytes"), [(3, 1 << 20), (3, 300), (4, 2000)])
def test_phrases_match_counts_of_all(spark, longest, range_bytes):
    draw = random.Random(longest)
    vocabulary = ["The", "the", "of", "état", "bé", "x.y", "a;", "b\x0b", "\x01", "new", "york\tcity", "", "q"]
    texts = [(draw.choice(["en", "fr", None]), " ".join(draw.choices(vocabulary, k=draw.randint(0, 60)))) for _ in range(120)]
    texts += [("en", None), ("en", ""), (None, " \t\n"), ("de", "x"), ("en", "new york " * 2000)]
    rows = [(1, text, lang, "x", "y", "z") for lang, text in texts]
    found = phrases.collocations(spark.createDataFrame(rows, COLUMNS).repartition(3), longest=longest, least=5, top=40, range_bytes=range_bytes)
    assert {tuple(r) for r in found.collect()} == strongest(texts, longest, 5, 40)


def test_partitions_have_the_sizes_of_equal_rows():
    draw = np.random.default_rng(5)
    keys = [draw.integers(0, 6, 2000), draw.integers(-1, 9, 2000)]
    weights = draw.integers(1, 4, 2000)
    sizes = Counter()
    for first, second, weight in zip(*keys, weights):
        sizes[(first,)] += weight
        if second >= 0:
            sizes[first, second] += weight
    found = {}
    for depth, pointers, totals in phrases.equal_partitions(keys, weights, 70):
        found |= {tuple(int(key[at]) for key in keys[:depth]): total for at, total in zip(pointers, totals)}
    edges = {(0,), (5,), (0, 0), (5, 8)}
    assert {k: n for k, n in found.items() if k not in edges} == {k: n for k, n in sizes.items() if n >= 70 and k not in edges}
    assert all(found[k] == sizes[k] for k in edges if k in found)


def test_no_texts(spark):
    assert phrases.collocations(spark.createDataFrame([], COLUMNS)).collect() == []
