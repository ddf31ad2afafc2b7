"""Vector codes, repeated words, the term matrix and the filter audit against plain
Python on small tables with odd rows. All texts and vectors are made up for the tests."""

import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest

from churnlift.llm import filter_audit, term_matrix, vector_codes, word_repeats

SCHEMA = "doc_id long, text string, lang string, version string, `place` int, `a.b` string, Group string"


def _texts():
    rng = random.Random(8)
    vocabulary = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 9))) for _ in range(300)]

    def prose(n):
        return " ".join(rng.choice(vocabulary) for _ in range(n))

    passage, base = prose(45), prose(260)
    texts = [prose(n) for n in (5, 19, 20, 21, 199, 200, 400)] + [base] * 3
    texts += [f"{prose(30)} {passage} {prose(8)} {passage}", f"{passage}\n{prose(40)}", f"{prose(3)}\t{passage[:-4]}", prose(20_000)]
    return texts + [None, "", " \n\x0b", "x " * 90, "A B C " * 80, "50% & more #tags " + base, base.upper(), "é\x1c b \U0001f600 " * 70]


@pytest.fixture(scope="module")
def rows():
    return [(i * 3, t, (None, "", "en")[i % 3], "v", 1, "x", "g") for i, t in enumerate(_texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def _words(text):
    return re.findall("[^\x20\x09-\x0d]+", text or "")


def _without_repeated_windows(rows):
    seen, out = set(), {}
    for i, text in sorted(r[:2] for r in rows):
        words = _words(text)
        gone = set()
        for at in range(len(words) - 19):
            window = tuple(words[at:at + 20])
            if window in seen:
                gone |= set(range(at, at + 20))
            seen.add(window)
        out[i] = (len(words), len(gone), " ".join(w for at, w in enumerate(words) if at not in gone))
    return out


@pytest.mark.parametrize(("group_bytes", "block_windows", "counters"), [(8 << 20, 4 << 20, 4), (5000, 700, 4), (5000, 700, 0.01)])
def test_repeated_words_match_brute_force(docs, rows, monkeypatch, group_bytes, block_windows, counters):
    # Also with many groups and blocks, and with a sketch so small that all windows seem repeated.
    monkeypatch.setattr(word_repeats, "GROUP_BYTES", group_bytes)
    monkeypatch.setattr(word_repeats, "BLOCK_WINDOWS", block_windows)
    monkeypatch.setattr(word_repeats, "COUNTERS_PER_WINDOW", counters)
    got = word_repeats.without_repeated_words(docs).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_text"]) for r in got} == _without_repeated_windows(rows)
    assert len(got) == len(rows) and all(sum(s["end"] - s["start"] for s in r["removed"]) == r["n_removed"] for r in got)


def test_rows_of_one_document_follow_each_other(spark):
    text = " ".join(f"w{i}" for i in range(30))
    got = word_repeats.without_repeated_words(spark.createDataFrame(
        [(7, text), (7, text), (7, "a " + text), (None, text[4:])], "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["n_removed"]) for r in got) == [(0, 0), (7, 28), (7, 30), (7, 30)]


def test_term_matrix_holds_every_word_count(docs, rows):
    matrix, dictionary = term_matrix.document_term_matrix(docs)
    word = {r["term"]: r["word"] for r in dictionary.collect()}
    assert sorted(word) == list(range(len(word)))
    got = {}
    for shard in matrix.collect():
        for i, doc_id in enumerate(shard["doc_ids"]):
            cells = slice(shard["row_starts"][i], shard["row_starts"][i + 1])
            got[doc_id] = {word[t]: n for t, n in zip(shard["terms"][cells], shard["counts"][cells], strict=True)}
    assert got == {i: dict(Counter(_words(text))) for i, text, *_ in rows}


def test_filter_audit_matches_every_order_run_in_turn(spark, docs, rows):
    labels = {0: (1, 0), 15: (1, 1), 21: (1, None), 24: (0, 1), 30: (None, 1), 42: (1, 1), 999: (1, 1)}
    failed, first = {}, {}
    for i, text, *_ in rows:
        text = text or ""
        words = _words(text)
        tests = (len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
                 re.search("[#$%&*|]", text), first.setdefault(text, i) < i)
        failed[i] = {f for f, fails in zip("ABCDE", tests, strict=True) if fails}
    want, shapley = {}, Counter()
    for part in ("", "en"):
        ids = [r[0] for r in rows if (r[2] or "") == part]
        for order in map("".join, itertools.permutations("ABCDE")):
            left = ids
            for step, f in enumerate(order, 1):
                gone = [i for i in left if f in failed[i]]
                left = [i for i in left if f not in failed[i]]
                shapley[part, f] += len(gone)
                want[part, order, step] = (
                    len(left), len(gone), sum(f in failed[i] for i in ids) - len(gone), sum(failed[i] == {f} for i in ids),
                    sum(labels.get(i, (0, 0))[0] == 1 for i in gone), sum(labels.get(i, (0, 0))[1] == 1 for i in gone))
    marks = spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int")
    got = filter_audit.audit_filters(filter_audit.failed_filters(docs), marks).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in want.items()}


def _nearest(points, codebook):
    return ((points[:, None] - codebook[None]) ** 2).sum(axis=2).argmin(axis=1)


@pytest.mark.parametrize("n", [1, 3, 64, 700])
def test_tree_search_finds_the_first_nearest_entry(n):
    rng = np.random.default_rng(n)
    # Few distinct values, so that ties and equal entries occur.
    points, codebook = rng.integers(-9, 9, (n, 3)), rng.integers(-6, 6, (40, 3))
    order = vector_codes.tree_order(points, 4)
    found = np.full(n, -1)
    for starts, ends, entries in vector_codes.nearest_entries(vector_codes.tree_levels(points[order], 4), codebook):
        for start, end, entry in zip(starts, ends, entries, strict=True):
            assert (found[order[start:end]] == -1).all()
            found[order[start:end]] = entry
    assert (found == _nearest(points, codebook)).all()


def test_vector_codes_match_plain_iterations(spark):
    rng = np.random.default_rng(3)
    vectors = np.round(rng.normal(size=(300, 8)), 2).astype(np.float32)
    vectors[40:200] = vectors[7]
    rows = [(i, [float(x) for x in v], "x") for i, v in enumerate(vectors)]
    bad = [(900, None, "x"), (901, [None] + [0.0] * 7, "x"), (902, [float("nan")] + [0.0] * 7, "x"), (903, [float("inf")] * 8, "x"),
           (904, [1.0] * 4, "x"), (905, [], "x")]
    codes, codebooks = vector_codes.compress_vectors(
        spark.createDataFrame(rows + bad, "vec_id long, embedding array<float>, vector string").repartition(3), parts=4, entries=20)
    parts = np.floor(vectors.astype(float) * 256).astype(int).reshape(300, 4, 2).transpose(1, 0, 2)
    for points, codebook in zip(parts, codebooks, strict=True):
        want = points[:20].copy()
        for _ in range(2):
            near = _nearest(points, want)
            for e in set(near):
                want[e] = points[near == e].sum(axis=0) // (near == e).sum()
        assert (codebook == want).all()
    near = np.stack([_nearest(p, c) for p, c in zip(parts, codebooks, strict=True)])
    error = sum(((p - c[a]) ** 2).sum(axis=1) for p, c, a in zip(parts, codebooks, near, strict=True))
    assert {r["vec_id"]: (r["code"], r["error"]) for r in codes.collect()} == {
        i: (bytes(near[:, i].tolist()).hex(), error[i]) for i in range(300)}


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert word_repeats.without_repeated_words(docs).count() == 0
    assert filter_audit.audit_filters(filter_audit.failed_filters(docs), labels).count() == 0
    assert vector_codes.compress_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"))[0].count() == 0
