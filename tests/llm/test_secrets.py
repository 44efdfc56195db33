"""Places of secrets against a search in plain Python. All credentials are made up."""

from __future__ import annotations

import hashlib
import math
import random
import re
import string
from collections import Counter

from dxflow.llm import secrets

FORMS = {
    "assign": r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]+",
    "hex": r"[0-9a-f]+",
}
LEAST = {"access": 16, "hex": 32}


def places(text: str) -> tuple[list[str], list[str]]:
    """Known forms, and all spans in order, as kind:start:end."""
    known = []
    for rank, (kind, pattern) in enumerate(FORMS.items()):
        for m in re.finditer(pattern, text):
            if len(m[1]) >= 8 if kind == "assign" else len(m[0]) >= LEAST[kind]:
                known.append((m.start(), rank, m.end(), kind))
    found = list(known)
    for m in re.finditer(r"[A-Za-z0-9+/_-]{20,}", text):
        word = m[0]
        counts = [Counter(word[i : i + 20]).values() for i in range(len(word) - 19)]
        bits = max(-sum(n / 20 * math.log2(n / 20) for n in c) for c in counts)
        least = 3.0 if re.fullmatch("[0-9A-Fa-f]+", word) else 3.8
        mixed = re.search("[0-9]", word) and re.search("[A-Za-z]", word) and not re.search(secrets.ALLOWED, word)
        if mixed and bits >= least and not any(s < m.end() and m.start() < e for s, _r, e, _k in known):
            found.append((m.start(), 3, m.end(), "entropy"))
    return tuple([f"{kind}:{start}:{end}" for start, _rank, end, kind in sorted(spans)] for spans in (known, found))


def test_all_places_match_a_plain_search(spark, scratch_dir):
    draw = random.Random(8)
    letters = string.ascii_letters + string.digits
    parts = [
        lambda: "".join(draw.choices(letters, k=draw.randint(15, 700))),
        lambda: "".join(draw.choices("0123456789abcdef", k=draw.randint(20, 70))),
        lambda: f"{draw.choice(['Password', 'api_key', 'token'])}{draw.choice([' = ', ':', '=']) }{''.join(draw.choices(letters, k=draw.randint(5, 30)))}",
        lambda: "AKIA" + "".join(draw.choices(string.ascii_uppercase, k=draw.randint(8, 20))),
        lambda: draw.choice(["été 😀", "word", "aaaaaaaaaaaaaaaaaaaaaaaaa1", "/", "-"]),
    ]
    texts = ["".join(draw.choice(parts)() + draw.choice([" ", "\n", ".", ""]) for _ in range(draw.randint(0, 40))) for _ in range(60)]
    texts += [None, "", "\n".join(hashlib.md5(str(i).encode()).hexdigest() for i in range(2000))]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    for row in secrets.find_secrets(spark, scratch_dir).collect():
        known, found = places(texts[row.doc_id] or "")
        counts = [sum(place.startswith(kind) for place in known) for kind in FORMS]
        assert [row.n_assign, row.n_access, row.n_hex] == counts
        assert row.base_sha256 == hashlib.sha256(",".join(known).encode()).hexdigest()
        assert row.spans == ",".join(found)


def test_a_long_random_string_is_one_place(spark):
    text = "".join(random.Random(1).choices(string.ascii_letters + string.digits, k=100_000))
    found = secrets.with_secrets(spark.createDataFrame([(text,)], "text string")).first().secrets
    assert [tuple(span) for span in found] == [(0, 3, 100_000)]
