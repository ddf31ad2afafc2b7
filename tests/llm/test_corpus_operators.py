"""Corpus operators against plain Python on small tables with odd rows. All
texts and identifiers here are made up for the tests."""

import collections
import hashlib
import random
import re

import numpy as np
import pytest

from churnlift.llm import (
    balanced_shards,
    binary_fuse,
    bin_packing,
    components,
    exact_dedup,
    ngram_join,
    personal_data,
    quality_outliers,
    source_mixing,
    suffix_dedup,
    suffix_order,
    url_filters,
    warc_archives,
)
from churnlift.session import fresh_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copy_no string, key string"


def _texts():
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(400)]

    def prose(n):
        return " ".join(rng.choice(vocabulary) for _ in range(n))

    base, shared = prose(150), prose(90)
    near = base.split()
    near[40] = "changed"
    texts = [prose(n) for n in (30, 60, 120, 200, 400)] * 2
    texts += [base, " ".join(near), base.replace(" ", "\n", 3), f"{prose(50)} {shared} {prose(40)}", f"{prose(30)} {shared}"]
    return texts + [None, "", " \n\t", "one two", "One TWO", "*** " * 60, "a" * 3000, prose(9000), "é\U0001f600 " * 200]


@pytest.fixture(scope="module")
def rows():
    return [(i, t, None if i % 5 == 0 else "en", None if i % 7 == 0 else f"s{i % 3}", None, "x", "y") for i, t in enumerate(_texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_empty_tables_give_empty_results(spark, empty):
    for operator in (quality_outliers.judge_quality, exact_dedup.deduplicate, source_mixing.mix_sources, bin_packing.pack_documents,
                     ngram_join.similar_sets, personal_data.find_personal_data, suffix_dedup.without_repeats):
        assert operator(empty).count() == 0
    assert balanced_shards.balance_shards(empty.selectExpr("doc_id", "doc_id as link")).count() == 0


def test_quality_counts_and_outliers(spark):
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(3000)]
    texts = [" ".join(rng.sample(words, 100)) + "." for _ in range(300)]
    texts += [" ".join(w + "###" for w in rng.sample(words, 100)), "short text", None, "a b c d e f g h " * 30, "x\nx\n \n \nx"]
    got = _by_id(quality_outliers.judge_quality(spark.createDataFrame(
        [(i, t, "en", "s") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")))
    assert all(got[i]["kept"] for i in range(300))
    assert not got[300]["base_failed"] and not got[300]["kept"] and got[300]["n_symbols"] == 300
    assert [got[i]["kept"] for i in range(301, 305)] == [False] * 4
    assert got[303]["n_repeat_words"] == 240 and got[304]["n_dup_lines"] == 2 and got[302]["n_words"] == 0


def test_poor_texts_are_outliers_in_a_group_that_they_fill_to_two_fifths(spark):
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(3000)]
    good = [" ".join(rng.sample(words, rng.randint(60, 200))) + "." for _ in range(300)]
    poor = [" ".join(w + "#" * rng.randint(1, 4) for w in rng.sample(words, rng.randint(60, 200))) for _ in range(200)]
    got = _by_id(quality_outliers.judge_quality(spark.createDataFrame(
        [(i, t, "en", "s") for i, t in enumerate(good + poor)], "doc_id long, text string, lang string, source string")))
    assert [i for i in got if got[i]["kept"] != (i < 300)] == []


def test_fit_has_the_least_determinant_that_a_search_from_random_starts_finds(spark):
    rng = np.random.default_rng(8)
    dims = quality_outliers.DIMS
    x = np.vstack([rng.normal(size=(330, dims)) @ rng.normal(size=(dims, dims)), rng.normal(size=(270, dims)) * 0.5 + 9])
    fit = quality_outliers.least_determinant_fits(spark.createDataFrame([("g", v.tolist()) for v in x], "grp string, x array<double>")).first()
    floors = np.diag(np.square(quality_outliers.FLOORS))
    best = np.inf
    for _ in range(100):
        core = x[rng.choice(len(x), dims + 1, replace=False)]
        for _ in range(30):
            centre, precision = core.mean(axis=0), np.linalg.inv(np.cov(core.T, bias=True) + floors)
            core = x[np.argsort(np.einsum("ni,ij,nj->n", x - centre, precision, x - centre))[:len(x) // 2]]
        best = min(best, np.linalg.slogdet(np.cov(core.T, bias=True) + floors)[1])
    found = -np.linalg.slogdet(np.reshape(fit["precision"], (dims, dims)))[1]
    assert found < best + 0.1


def test_text_that_stammers_is_an_outlier(spark):
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(3000)]
    texts = [" ".join(rng.sample(words, 100)) + "." for _ in range(300)] + [" ".join(w for w in rng.sample(words, 25) for _ in range(4))]
    got = _by_id(quality_outliers.judge_quality(spark.createDataFrame(
        [(i, t, "en", "s") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")))
    assert [i for i in got if not got[i]["kept"]] == [300] and not got[300]["base_failed"]


def test_fuse_filters_hold_every_key():
    keys = np.random.default_rng(5).integers(0, 2**63, 20_000).astype(np.uint64)
    for n in (0, 1, 2, 7, 20_000):
        assert binary_fuse.contains(binary_fuse.build(keys[:n]), keys[:n]).all()
    assert binary_fuse.contains(binary_fuse.build(keys), keys + np.uint64(1)).mean() < 0.001


def test_exact_duplicates_match_grouping_in_python(docs, rows):
    groups = collections.defaultdict(list)
    for i, text, *_ in rows:
        groups[re.sub("[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), i))
    want = {(i, min(g)[1], len(g), i == min(g)[1], hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for _, i in g}
    assert {tuple(r) for r in exact_dedup.deduplicate(docs).collect()} == want


def test_mixing_reaches_target_weights(spark):
    docs = spark.range(6000).selectExpr("id as doc_id", "repeat('x', 50) as text", "if(id % 10 = 0, 'small', 'large') as source")
    mixed = source_mixing.mix_sources(docs, {"small": 1.0, "large": 1.0})
    n = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(n["small"] / 3000 - 1) < 0.1 and abs(n["large"] / 3000 - 1) < 0.1
    assert mixed.columns == ["doc_id", "text", "source", "copy_no"]


def test_packing_keeps_every_byte_and_separates_sources(docs, rows):
    packed = bin_packing.pack_documents(docs, capacity=4096).collect()
    pieces, bins = collections.defaultdict(int), collections.defaultdict(list)
    for r in packed:
        pieces[r["doc_id"]] += r["n_tokens"]
        bins[r["sequence"]].append(r)
    assert pieces == {i: max(1, len((t or "").encode())) for i, t, *_ in rows}
    source = {r[0]: r[3] for r in rows}
    for held in bins.values():
        assert sum(r["n_tokens"] for r in held) <= 4096
        assert len({source[r["doc_id"]] for r in held}) == len(held)


@pytest.mark.parametrize(("n", "percent"), [(4, 85), (5, 80)])
def test_similar_sets_match_all_pairs(spark, docs, rows, n, percent):
    # Versions of one text with more and more words added or changed, around both limits.
    base = [f"w{i}" for i in range(200)]
    versions = [base + [f"x{k}-{i}" for i in range(6 * k)] for k in range(1, 12)]
    versions += [[f"y{k}-{i}" if i % (200 // k) == 20 else w for i, w in enumerate(base)] for k in range(1, 8)]
    more = [(1000 + i, " ".join(v), "en", "s0", None, "x", "y") for i, v in enumerate([base, *versions])]
    docs, rows = docs.unionByName(spark.createDataFrame(more, SCHEMA)), rows + more

    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words)} if 0 < len(words) < n else {tuple(words[i:i + n]) for i in range(len(words) - n + 1)}

    sets, component = {r[0]: shingles(r[1]) for r in rows}, {r[0]: r[0] for r in rows}
    for _ in rows:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= percent * len(x | y):
                    component[a] = component[b] = min(component[a], component[b])
    got = ngram_join.similar_sets(docs, n, percent).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {i: (len(sets[i]), component[i]) for i in sets}


def test_sets_with_one_centre_meet_few_others_each(spark):
    nearest = spark.range(1, 401).selectExpr("0L as a", "id as b")
    pairs = {(r.a, r.b) for r in ngram_join._dealt(nearest, 0).collect()}
    assert len(pairs) <= ngram_join.DEALS * 400
    assert {x for pair in pairs for x in pair} == set(range(1, 401))
    assert all(a < b for a, b in pairs)


def test_components_take_in_further_edges(spark):
    first, more = [(1, 2), (3, 4), (4, 9), (20, 21)], [(2, 9), (1, 4), (30, 31), (21, 31), (5, 5), (3, 9)]
    labels = components.connected_components(spark.createDataFrame(first, "a long, b long"))
    got = components.joined_components(labels, spark.createDataFrame(more, "a long, b long")).collect()
    assert {r.node: r.component for r in got} == {1: 1, 2: 1, 3: 1, 4: 1, 9: 1, 20: 20, 21: 20, 30: 20, 31: 20}
    assert len(got) == 9


def test_set_differences_are_never_overstated():
    rng = np.random.default_rng(2)
    for n, m in ((10, 9), (300, 250), (300, 900)):
        a = np.unique(rng.integers(0, 2**63, n).astype(np.uint64))
        b = np.unique(np.concatenate([a[: n // 2], rng.integers(0, 2**63, m).astype(np.uint64)]))
        assert ngram_join.sketch_difference(ngram_join._sketch(a), ngram_join._sketch(b)) <= np.setxor1d(a, b).size


def test_shards_are_even_and_keep_links(spark):
    rows = spark.range(4003).selectExpr("id as doc_id", "if(id % 3 = 0, -1, id div 6) as link")
    got = balanced_shards.balance_shards(rows, shards=10).toPandas()
    counts = got.groupby("shard").size()
    assert len(got) == 4003 and len(counts) == 10 and counts.max() - counts.min() <= 1
    assert all(sorted(g) == list(range(len(g))) for _, g in got.groupby("shard")["slot"])
    # A third of all rows has one key, which needs four shards of 400 rows.
    assert got[got.link == -1].shard.nunique() == 4
    # 667 keys of four rows each; a few stay split where quotas were full, and one at each border.
    assert (got[got.link >= 0].groupby("link").shard.nunique() > 1).sum() <= 33


def test_list_entries_apply_only_while_valid(spark):
    captures = spark.sql("""select * from values (1, 'http://a.bad.test/x', date'2024-01-05'), (2, 'http://a.bad.test/x', date'2024-03-01'),
        (3, 'https://ok.test/ads/1?q', date'2024-01-05'), (4, 'https://ok.test/news', date'2024-01-05'), (5, null, date'2024-01-05'),
        (6, 'no address', null), (7, 'http://notbad.test/', date'2024-01-05') as t(page_id, url, fetched_on)""")
    changes = spark.sql("""select * from values ('spam', 'bad.test', date'2024-01-05', true), ('spam', 'bad.test', date'2024-02-01', false),
        ('ads', 'ok.test/ads', date'2023-01-01', true), (null, 'x', null, true) as t(list_name, entry, changed_on, listed)""")
    got = url_filters.filter_captures(captures, changes)
    assert {r["page_id"] for r in got.where("blocked").collect()} == {1, 3} and got.count() == 7


def test_numbers_behind_telling_words_are_found(spark):
    texts = [f"Hotline: +1 (555) 010-{1000 + i} today" for i in range(40)] + ["Hotline: 0555 010 999 today", "total 123456789 items"]
    texts += ["mail a.b@c.example.org or 10.0.0.256, 10.0.0.25", "card 4111 1111 1111 1111.", None, "1" * 50_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = _by_id(personal_data.find_personal_data(docs))
    assert [(s["kind"], s["start"], s["end"]) for s in got[40]["learnt"]] == [("phone", 9, 21)]
    assert not got[41]["learnt"] and len(got[43]["card"]) == 1 and not got[44]["email"]
    assert [(s["start"], s["end"]) for s in got[42]["email"]] == [(5, 22)] and [s["value"] for s in got[42]["ip"]] == ["10.0.0.25"]


def _learnt(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {texts[i][s["start"]:s["end"]]: s["kind"] for i, r in _by_id(personal_data.find_personal_data(docs)).items() for s in r["learnt"]}


def test_words_before_mixed_numbers_tell_nothing(spark):
    texts = [f"ref +1 555 010 {2000 + i}" for i in range(40)] + [f"ref {7_000_000 + i}" for i in range(60)]
    assert _learnt(spark, texts) == {}


def test_words_before_addresses_never_label_plain_numbers(spark):
    texts = [f"contact u{i}@example.org" for i in range(40)] + ["contact 7000000", "contact ann at example dot org", "look at item dot com"]
    assert _learnt(spark, texts) == {"ann at example dot org": "email"}


def test_finds_reveal_further_words_and_those_further_finds(spark):
    # "ring" stands before no seed, only before numbers that "hotline" reveals.
    texts = [f"hotline +1 555 010 {2000 + i}" for i in range(40)] + [f"hotline 555-20{i:02d}" for i in range(6)]
    texts += [f"ring 555-20{i:02d}" for i in range(6)] + ["ring 555-7777", "item 555-8888"]
    assert _learnt(spark, texts) == {**{f"555-20{i:02d}": "phone" for i in range(6)}, "555-7777": "phone"}


def test_archives_return_what_was_written(spark):
    pages = [(1, "http://a.test/é x", "p" * 200), (2, None, "p" * 200), (3, "u", None), (4, "u", "ab"), (5, "u", "ab"),
             (6, "u", "é\r\n\r\nWARC/1.1\r\n" * 200_000)]
    manifest = warc_archives.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), fresh_path(spark, "archives"))
    got = {r["page_id"]: tuple(r)[1:] for r in warc_archives.archived_records(manifest).collect()}
    for page_id, _, html in pages:
        payload = (html or "").encode()
        revisit = page_id == 2
        assert got[page_id] == (len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if revisit else "response", 1 if revisit else None)
    chunks = warc_archives.read_chunks(manifest).where("page_id = 6").orderBy("chunk_no").collect()
    assert len(chunks) > 1 and b"".join(c["data"] for c in chunks).decode() == pages[5][2]


def _without_repeats(rows):
    texts, seen = {r[0]: (r[1] or "").encode() for r in rows}, collections.Counter()
    for raw in texts.values():
        seen.update(raw[p:p + 400] for p in range(len(raw) - 399))
    out = {}
    for i, raw in texts.items():
        gone = bytearray(len(raw))
        for p in range(len(raw) - 399):
            if seen[raw[p:p + 400]] > 1:
                gone[p:p + 400] = b"\1" * 400
        kept = bytes(c for c, x in zip(raw, gone, strict=True) if not x)
        out[i] = (len(raw), sum(gone), sum(1 for run in bytes(gone).split(b"\0") if run), hashlib.sha256(kept).hexdigest())
    return out


@pytest.mark.parametrize("sorted_contexts", [2048, 1])
def test_repeated_passages_match_brute_force(docs, rows, monkeypatch, sorted_contexts):
    monkeypatch.setattr(suffix_dedup, "SORTED_CONTEXTS", sorted_contexts)
    got = {r["doc_id"]: tuple(r)[1:] for r in suffix_dedup.without_repeats(docs).collect()}
    assert got == _without_repeats(rows)


def test_spans_merge_without_holding_them_all(spark):
    rng = random.Random(8)
    spans = [(doc, start, start + rng.randint(1, 30)) for doc in range(20) for start in rng.choices(range(2000), k=rng.randint(1, 150))]
    merged = suffix_dedup.merged_spans(spark.createDataFrame(spans, "doc_id long, start int, end int"))
    got = {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in merged.collect()}
    want = collections.defaultdict(list)
    for doc, start, end in sorted(spans):
        if want[doc] and start <= want[doc][-1][1]:
            start, end = want[doc][-1][0], max(end, want[doc].pop()[1])
        want[doc].append((start, end))
    assert got == want
    # No Python worker gets a document's spans as one list.
    assert "Python" not in merged._jdf.queryExecution().executedPlan().toString()


def test_suffixes_sort_like_bytes():
    data = np.random.default_rng(1).integers(97, 99, 2000).astype(np.uint8)
    at = np.arange(0, 1500, 5)
    order = suffix_order.Suffixes(data, at, np.full(at.size, 450), np.zeros(at.size, dtype=np.int64)).order()
    assert order.tolist() == sorted(range(at.size), key=lambda i: data[at[i]:at[i] + 450].tobytes())
