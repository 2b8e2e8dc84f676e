"""Training-data operators against brute force and exact round trips, on small rows with odd ones.

All texts, pages and vectors here are made up for the tests.
"""

import collections
import hashlib
import itertools
import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import (exact_search, languages, length_batches, near_duplicates, posting_lists, quality, repeated_passages,
                        source_mix, token_files, web_archives)
from quarry.session import new_run_dir

DOCS = "doc_id long, text string, source string, lang string, bucket string"


def _texts():
    rng = np.random.default_rng(8)
    words = ["".join(rng.choice(list("abcdeé"), rng.integers(2, 7))) for _ in range(400)]
    texts = [" ".join(rng.choice(words, n)) for n in (5, 40, 90, 200, 30, 60, 900)]
    near = texts[3].split()
    near[7] = "other"
    return [*texts, texts[1], texts[1].upper(), " ".join(near), texts[2] + "\n" + texts[3], None, "", " \t\n", "one", "one two",
            "one", "x" * 5000, "na " * 300, texts[6] + " end", " ".join(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, [None, "b", "a"][k % 3], "en", "z") for k, t in enumerate(_texts())]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def test_near_duplicates_match_brute_force(docs):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()

    sets = {k: shingles(t) for k, t in enumerate(_texts())}
    group = {k: k for k in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and 100 * len(x & y) >= 85 * len(x | y):
                    group[a] = min(group[a], group[b])
    got = near_duplicates.near_duplicate_groups(docs, width=3, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {k: (len(sets[k]), group[k]) for k in sets}
    assert len(got) == len(sets)


def test_repeated_rows_stay_once(spark):
    rows = [(k, " ".join(f"w{k}x{i}" for i in range(80)), "a", "en", "z") for k in (1, 2, 2, 3)]
    alone = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, DOCS).repartition(3))
    kept = repeated_passages.drop_repeated_passages(alone).collect()
    assert sorted(map(tuple, kept)) == sorted(set(rows))


def test_linked_pairs_count_whole_sets():
    rng = np.random.default_rng(2)
    sets = [np.unique(rng.integers(0, 60, n).astype(np.uint64)) for n in (3, 40, 80, 200, 200)]
    got = near_duplicates.linked_pairs(sets, sets, 80)
    assert got.tolist() == [[len(set(a) & set(b)) * 100 >= 80 * len(set(a) | set(b)) for b in sets] for a in sets]


@pytest.mark.parametrize("crowd", [50_000, 1])
def test_repeated_passages_match_brute_force(docs, crowd):
    length, texts = 20, {k: (t or "").encode() for k, t in enumerate(_texts())}
    seen = collections.Counter(t[i:i + length] for t in texts.values() for i in range(len(t) - length + 1))
    want = {}
    for k, t in texts.items():
        gone = np.zeros(len(t) + 1, dtype=bool)
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                gone[i:i + length] = True
        kept = bytes(c for c, g in zip(t, gone, strict=False) if not g)
        want[k] = (len(t), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), hashlib.sha256(kept).hexdigest())
    got = repeated_passages.remove_repeated(docs, length=length, crowd=crowd).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got} == want


def test_mix_meets_targets_and_caps_repeats(docs):
    sizes, mix = source_mix.mix_sources(docs, [3, 1, 2], block_words=8)
    taken = dict(mix.groupBy("doc_id").agg(F.sum("words")).collect())
    rows = sizes.collect()
    assert len(rows) == len(_texts()) and all(taken.get(r.doc_id, 0) <= 2 * r.size for r in rows)
    by_source = collections.defaultdict(int)
    for r in rows:
        by_source[r.target] += taken.get(r.doc_id, 0)
    assert all(abs(n - t) <= 16 for t, n in by_source.items())
    mixed = source_mix.mixed_documents(docs, [3, 1, 2], block_words=8)
    assert mixed.columns == docs.columns
    assert mixed.agg(F.sum(source_mix.word_count(F.col("text")))).first()[0] == sum(taken.values())


def test_mix_follows_weights_and_limits(spark, capfd):
    """Targets against a plain calculation, also for a source of a few words and a repeated row."""
    words = {"a": 40_000, "b": 60, "c": 3_000, None: 20_000}
    rows = [(f"{s}{k}", " ".join(["w"] * (n // 20)), s) for s, n in words.items() for k in range(20)]
    table = spark.createDataFrame([*rows, rows[0], ("none", None, "b"), ("", "", "d")], "doc_id string, text string, source string").repartition(3)
    want, left, weights = {"d": 0.0}, 1.5 * sum(words.values()), {"a": 3, "b": 1, "c": 2, None: 1}  # d weighs 3 but has no words
    while weights:
        full = [s for s in weights if left * weights[s] / sum(weights.values()) > 2 * words[s]]
        want |= {s: 2 * words[s] if full else left * weights[s] / sum(weights.values()) for s in full or weights}
        left -= sum(2 * words[s] for s in full)
        weights = {s: w for s, w in weights.items() if full and s not in full}
    sizes, mix = source_mix.mix_sources(table, [3, 1, 2])
    assert {r.source: r.target for r in sizes.join(table, "doc_id").collect()} == pytest.approx(want)
    taken = {r.source: r.n for r in mix.join(table.distinct(), "doc_id").groupBy("source").agg(F.sum("words").alias("n")).collect()}
    assert all(abs(taken[s] - want[s]) <= max(1, 0.02 * want[s]) for s in words)
    mix.explain()
    plan = capfd.readouterr().out
    assert "SortMergeJoin [source_no" in plan
    mixed = source_mix.mixed_documents(table, [3, 1, 2])
    assert mixed.groupBy("doc_id").count().agg(F.max("count")).first()[0] == 2


def test_permutation_covers_every_block():
    for n in (1, 2, 7, 64, 1000):
        got = source_mix.permuted(np.arange(n), np.full(n, n), np.full(n, 99))
        assert sorted(got) == list(range(n))


def test_boundaries_need_the_least_padding(docs):
    lengths, counts = np.array([1, 2, 5, 9, 10]), np.array([4, 1, 3, 1, 2])
    padding = {b: sum(n * (min(x for x in b if x >= size) - size) for size, n in zip(lengths, counts, strict=True))
               for b in itertools.product([1, 2, 5, 9], [1, 2, 5, 9], [10])}
    assert padding[tuple(length_batches.best_boundaries(lengths, counts, 3))] == min(padding.values())
    rows = length_batches.length_batches(docs, buckets=3, budget=500).collect()
    assert len({(r.bucket, r.batch, r.slot) for r in rows}) == len(rows) == len(_texts())
    sizes = collections.Counter((r.bucket, r.batch, r.padded_length) for r in rows)
    assert all(n == 1 or n * width <= 500 for (_, _, width), n in sizes.items())
    assert all(r.length <= r.padded_length for r in rows)


def test_long_texts_need_the_least_padding(spark):
    sizes = [*range(257, 900, 37), 901, 901, 903]
    texts = spark.createDataFrame([(k, "a " * n) for k, n in enumerate(sizes)], "doc_id long, text string")
    rows = length_batches.length_batches(texts, buckets=3).collect()
    least = min(sum(min(x for x in b if x >= n) for n in sizes) for b in itertools.product(sizes, sizes, [903]))
    assert sum(r.padded_length for r in rows) == least
    assert all(r.padded_length == max(o.length for o in rows if o.bucket == r.bucket) for r in rows)


def test_token_files_hold_the_tokenizers_ids(spark, docs):
    from tokenizers import Tokenizer
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    extra = ["a  b \n c  d", "it's, we'll\n\nend \n", " 12,5 $$$ !! ñandú . x", "\n", "a\nb's",
             "one two.<|endoftext|> three, four<|endoftext|>", "half <|endoftext", "|> a mark", "<|endoftext|>"]
    texts = _texts() + extra
    path = f"{new_run_dir(spark, 'test')}/tokens"
    token_files.write_token_files(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path, file, files=4)
    rows = token_files.read_token_files(spark, path).orderBy("doc_id").collect()
    at, tokenizer = 0, Tokenizer.from_file(file)
    for row, text in zip(rows, texts, strict=True):
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert (row.ids, row.start, row.n_tokens) == (want, at, len(want))
        at += len(want)
    assert [list(r.ids).count(50256) for r in rows[-4:]] == [2, 0, 0, 1]
    sums = token_files.token_checksums(token_files.read_token_files(spark, path)).collect()
    assert {r.doc_id: r.ids_crc32 for r in sums} == {r.doc_id: zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in rows}


def test_pieces_join_to_the_ids_of_whole_texts():
    from tokenizers import Tokenizer
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng, tokenizer = np.random.default_rng(12), Tokenizer.from_file(file)
    parts = ["a", "Word", "é", "7", ".", "|", "'s", "...", *[" ", "\n", "\u00a0", "\t", "\r\n", "\u2028", "\u3000", "\x85", "\x1f", "\u200b"] * 2]
    texts = ["a\n\u00a0\nb", *("".join(rng.choice(parts, rng.integers(1, 14))) for _ in range(20_000))]
    data = np.frombuffer("".join(texts).encode(), dtype=np.uint8)
    ids, bounds = token_files.PieceEncoder(file).encode(data, np.concatenate(([0], np.cumsum([len(t.encode()) for t in texts]))), 0)
    whole = tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [t for t, e, a, b in zip(texts, whole, bounds[:-1], bounds[1:], strict=True) if [*e.ids, 0] != ids[a:b].tolist()] == []


def test_token_files_of_odd_rows(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    table = spark.createDataFrame([(2, "b"), (None, "a"), (2, "b"), (1, None)], "doc_id long, text string")
    for rows, sizes in ((table, [2, 1, 2, 2]), (table.limit(0), [])):
        path = f"{new_run_dir(spark, 'test')}/tokens"
        token_files.write_token_files(rows, path, file, files=2)
        got = token_files.read_token_files(spark, path).orderBy("start").collect()
        assert [r.n_tokens for r in got] == sizes and [r.start for r in got] == [sum(sizes[:k]) for k in range(len(sizes))]


def test_archives_round_trip_with_revisits(spark):
    html = [None, "", "short", "short", "é" * 600, "é" * 600, "é" * 600, "y" * 1_200_000]
    pages = spark.createDataFrame([(k, f"http://a.example/{k}" if k else None, h) for k, h in enumerate(html)],
                                  "page_id long, url string, html string")
    path = new_run_dir(spark, "test")
    web_archives.write_archives(pages, path)
    rows = web_archives.read_archives(spark.read.parquet(f"{path}/index"), path).orderBy("page_id").collect()
    assert [r.record_type for r in rows] == ["response"] * 4 + ["revisit"] * 2 + ["response"] * 2
    assert [r.refers_to for r in rows] == [None] * 4 + [6, 6] + [None] * 2
    for r, h in zip(rows, html, strict=True):
        raw = (h or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(raw), hashlib.sha1(raw).hexdigest())
        assert bytes(r.payload) == (b"" if r.record_type == "revisit" else raw)


def _vectors(spark):
    rng = np.random.default_rng(6)
    rows = [(k, [float(x) for x in rng.normal(size=24) * (1 + k % 3)]) for k in range(1200)]
    rows += [(k, rows[0][1]) for k in range(1200, 1230)]
    odd = [(2000, None), (2020, [None] * 24), (2040, [float("nan")] * 24), (2060, [float("inf")] + [0.0] * 23)]
    return dict(rows), spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")


def test_exact_search_matches_brute_force(spark):
    known, table = _vectors(spark)
    ids, levels = np.array(list(known)), np.floor(64 * np.array(list(known.values())))
    rows = exact_search.exact_top_k(table, F.col("vec_id") % 20 == 0).collect()
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in rows}
    want = {}
    for q in ids[ids % 20 == 0]:
        scores = levels @ levels[ids == q][0]
        best = [i for i in np.lexsort((ids, -scores)) if ids[i] != q][:20]
        want |= {(q, n + 1): (ids[i], scores[i]) for n, i in enumerate(best)}
    assert got == want


def test_posting_lists_find_nearly_all_neighbours(spark):
    known, table = _vectors(spark)
    ids, vectors = np.array(list(known)), np.array(list(known.values()))
    found = {(r.query_id, r.vec_id) for r in posting_lists.nearest_neighbours(table, F.col("vec_id") % 20 == 0).collect()}
    want = set()
    for q in ids[ids % 20 == 0]:
        scores = np.einsum("ij,j->i", vectors, vectors[ids == q][0])
        want |= {(q, ids[i]) for i in [i for i in np.lexsort((ids, -scores)) if ids[i] != q][:20]}
    assert len(found) == len(want) and len(found & want) >= 0.9 * len(want)


def test_posting_lists_fill_up_small_groups(spark, monkeypatch):
    monkeypatch.setattr(posting_lists, "LIST_SIZE", 10)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(60, 24))
    vectors = np.concatenate([c + 0.001 * rng.normal(size=(n, 24)) for c, n in zip(centres, [10] * 50 + [1] * 10, strict=True)])
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    rows = posting_lists.nearest_neighbours(table, F.lit(True)).collect()
    assert collections.Counter(r.query_id for r in rows) == dict.fromkeys(range(len(vectors)), 20)
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    want = {(q, int(i)) for q, best in enumerate(np.argsort(-scores, axis=1)[:, :20]) for i in best}
    assert len({(r.query_id, r.vec_id) for r in rows} & want) >= 0.9 * len(want)
    few = posting_lists.nearest_neighbours(table.filter("vec_id % 40 = 0"), F.lit(True)).collect()
    assert collections.Counter(r.query_id for r in few) == dict.fromkeys(range(0, len(vectors), 40), 12)


def test_quality_of_held_out_rows(spark, sf001):
    rows = quality.run_quality(spark, sf001).join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").filter("held_out").collect()
    good, bad = [r.score for r in rows if r.quality == 1], [r.score for r in rows if r.quality == 0]
    assert np.mean([a > b for a in good for b in bad]) > 0.9
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.85


def test_quality_learns_when_every_row_has_a_label(spark):
    rng = np.random.default_rng(5)
    good = [" ".join(rng.choice(["the", "river", "was", "calm", "and", "we", "walked", "home."], 60)) for _ in range(40)]
    bad = ["".join(rng.choice(list("#$%&*=|~ 0123"), 300)) for _ in range(40)]
    texts = spark.createDataFrame(list(enumerate(good + bad)), "doc_id long, text string")
    rows = quality.score_quality(texts, texts.select("doc_id", (F.col("doc_id") < 40).cast("int").alias("quality"))).collect()
    assert min(r.score for r in rows if r.doc_id < 40) > 0.5 > max(r.score for r in rows if r.doc_id >= 40)


def test_languages_use_all_evidence(spark):
    rng = np.random.default_rng(1)
    taught = [(" ".join("".join(rng.choice(list(letters), 4)) for _ in range(200)), lang)
              for lang, letters in (("aa", "abcde"), ("bb", "mnopq")) for _ in range(5)]
    texts = [("mnop qpon nmpq", "one.bb", None), ("abcd edcb", "two.aa", "aa"), (None, "one.bb", None), ("", None, "aa"), (None, None, None)]
    texts = texts * 3 + [("mnop qpon nmpq opnm", "one.bb", "bb")] * 40
    table = spark.createDataFrame([(k, *t) for k, t in enumerate(texts)], "n long, text string, host string, declared string")
    rows = languages.identify_languages(table, spark.createDataFrame(taught, "text string, lang string")).orderBy("n").collect()
    assert len(rows) == len(texts) and [r.language for r in rows[:4]] == ["bb", "aa", "bb", "aa"]
    assert all(0 < r.confidence <= 1 for r in rows)


def test_empty_tables_give_empty_results(spark, docs):
    none, vectors = docs.limit(0), _vectors(spark)[1].limit(0)
    every = F.lit(True)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for result in (near_duplicates.near_duplicate_groups(none), repeated_passages.remove_repeated(none),
                   source_mix.mixed_documents(none, [1]), length_batches.length_batches(none), quality.score_quality(none, labels),
                   exact_search.exact_top_k(vectors, every), posting_lists.nearest_neighbours(vectors, every)):
        assert result.count() == 0
