"""Spelling variants against brute force. All words are made up for the tests."""

import collections
import re

import numpy as np
import pytest

from quarry.llm import spelling_variants as variants


def _near(a, b):
    """Whether one inserted, deleted or replaced letter turns one word into the other."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    k = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
    return a[k + 1:] == b[k + 1:] or a[k + 1:] == b[k:] or a[k:] == b[k + 1:]


def _expected(texts, min_length=7, min_count=2, ratio=10):
    counts = collections.Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= min_length and n >= min_count}
    forms, near = {}, {}
    for w in counts:
        found = sorted((-counts[v], v) for v in counts if _near(w, v))
        near[w] = len(found)
        forms[w] = found[0][1] if found and -found[0][0] >= ratio * counts[w] else None
    rows = {}
    for w, n in counts.items():
        root = w
        while forms[root]:
            root = forms[root]
        rows[w] = (forms[w], root, n, near[w], counts.get(forms[w]))
    return rows


def _texts(letters, sizes, seed):
    """Words over few letters, so that many are near each other; some with common beginnings and ends."""
    rng = np.random.default_rng(seed)
    words = {"".join(rng.choice(list(letters), n)) for n in rng.choice(sizes, 250)}
    words |= {"common" + w for w in list(words)[:60]} | {w + "ending" for w in list(words)[:60]}
    words |= {w[:k] + w[k + 1:] for w in list(words) for k in [int(rng.integers(len(w)))]}
    words = sorted(words)
    texts = [" ".join(rng.choice(words, 300)) for _ in range(12)]
    texts += [" ".join([words[k]] * (12 * 11 ** (k % 3))) for k in range(0, len(words), 9)]
    return texts


@pytest.mark.parametrize("letters,sizes,chunk", [("ab", [6, 7, 8, 9], 100_000), ("aébÀ", [7, 8, 10, 14], 100_000), ("abc", [7, 8, 9], 50)])
def test_variants_match_brute_force(spark, monkeypatch, letters, sizes, chunk):
    monkeypatch.setattr(variants, "CHUNK_ROWS", chunk)
    chain = "abcdefgh " * 3 + "abcdefgi " * 40 + "abcdexgi " * 500
    texts = [*_texts(letters, sizes, len(letters)), chain, None, "", " \n", "UPPERCASE uppercase ÀÉÀÉÀÉÀ àéàéàéà", "x" * 3000 + " " + "x" * 3001, "x" * 3000 + " " + "x" * 3001]
    table = spark.createDataFrame([(k, t, "a", 1) for k, t in enumerate(texts)], "id long, text string, word string, n int").repartition(3)
    rows = variants.spelling_variants(table).collect()
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows}
    assert len(got) == len(rows) and got == _expected(texts)
    assert got["abcdefgh"][:2] == ("abcdefgi", "abcdexgi")


def test_no_words(spark):
    assert variants.spelling_variants(spark.createDataFrame([(None,), ("a b",)], "text string")).count() == 0
