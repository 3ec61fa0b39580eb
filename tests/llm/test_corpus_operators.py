"""The corpus operators against brute force, exact round trips and made-up odd rows."""

from __future__ import annotations

import base64
import hashlib
import os
import re
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ringlist.llm import (line_dedup, main_text, mixing, near_duplicates, outliers, packing, quality, subwords, toxicity,
                          vector_search, warc)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {65 + i: 97 + i for i in range(26)}
DOCS = "doc_id long, text string, lang string, source string, kept string, distance string"

# Made up for the tests: nulls, blanks, ties, repeated rows, a very long text and clashing columns.
BASE = [f"w{i} x{i % 7}" for i in range(60)]
TEXT = " ".join(BASE)
ROWS = [
    (1, None, "en", None, "a", "b"), (2, "", None, "s", "a", "b"), (3, " \t\n ", "en", "s", None, None), (4, "one two", "en", "s", "a", "b"), (5, "ONE  two", "en", "s", "a", "b"),
    (6, TEXT, "en", "s", "a", "b"), (7, TEXT.upper(), "en", "s", "a", "b"), (8, TEXT.replace("w30", "zz"), "en", "s", "a", "b"), (8, TEXT.replace("w30", "zz"), "en", "s", "a", "b"),
    (9, " ".join(BASE[:30]), "en", "s", "a", "b"), (10, "A shared line here\nown é line ten\n  a SHARED line here\t", "de", "s", "a", "b"),
    (11, "a shared line here\nshort\nother", "de", "s", "a", "b"), (12, "short\nshort", "de", "s", "a", "b"), (13, "long " * 120_000 + "end", "de", "s", "a", "b"), (None, TEXT, "en", "s", "a", "b"),
    (14, "one <|endoftext|> two<|endoftext|><|endoftext|>\n<|endoftext", "en", "s", "a", "b")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, DOCS).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def table(spark, folder, name):
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def shingles(text):
    words = WORD.findall((text or "").translate(LOWER))
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} if words else set()


def brute_groups(rows):
    sets = {doc: shingles(text) for doc, text in rows if doc is not None}
    group, holders = {doc: doc for doc in sets}, defaultdict(list)
    def top(x):
        while group[x] != x:
            x = group[x]
        return x
    for doc, own in sorted(sets.items()):
        shared = Counter(other for s in own for other in holders[s])
        for other, n in shared.items():
            if 100 * n >= 75 * (len(own) + len(sets[other]) - n):
                a, b = sorted((top(doc), top(other)))
                group[b] = a
        for s in own:
            holders[s].append(doc)
    return {doc: (len(sets[doc]), top(doc)) for doc in sets}


def test_near_duplicate_groups_of_odd_rows(docs, nothing):
    found = near_duplicates.near_duplicate_groups(docs).collect()
    assert len(found) == len(ROWS)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found if r.doc_id is not None} == brute_groups([r[:2] for r in ROWS])
    assert all(r.kept == (r.doc_id is None or r.doc_id == r.component_id) for r in found)
    assert near_duplicates.near_duplicate_groups(nothing).count() == 0


def test_near_duplicate_groups_match_brute_force(spark, mid_dir):
    rows = table(spark, mid_dir, "documents")
    found = near_duplicates.near_duplicate_groups(rows).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_groups([(r.doc_id, r.text) for r in rows.collect()])


def test_copies_that_only_resemble_their_original_are_linked(spark):
    rng = np.random.default_rng(1)
    words = [f"t{i}" for i in range(200)]
    rows = [(0, " ".join(words))]
    for i in range(1, 150):
        own = list(words)
        for at in rng.choice(40, 5, replace=False) * 5:
            own[at] = f"n{i}-{at}"
        rows.append((i, " ".join(own)))
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == brute_groups(rows)


def test_pairs_among_many_documents_of_one_template_are_linked(spark):
    # Made-up texts: all are 0.70 alike, and each pair 0.77.
    template, rows = [f"t{i}" for i in range(165)], []
    for i in range(400):
        rows.append((i, " ".join(template + [f"p{i // 2}-{k}" for k in range(10)] + [f"n{i}-{k}" for k in range(25)])))
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == brute_groups(rows)


def brute_lines(rows):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(LOWER)
    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 10 and doc is not None:
                holders[key(line)].add(doc)
    found = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if doc is None or len(key(x)) < 10 or min(holders[key(x)]) == doc]
        found.append((doc, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return Counter(found)


def test_repeated_lines(spark, docs, nothing, mid_dir):
    for rows in (docs, table(spark, mid_dir, "documents")):
        found = line_dedup.without_repeated_lines(rows, ("lang",)).collect()
        assert Counter((r.doc_id, r.n_lines, r.n_dropped, r.kept_text) for r in found) == brute_lines([(r.doc_id, r.text) for r in rows.collect()])
    assert line_dedup.without_repeated_lines(nothing).count() == 0


def test_packing_keeps_every_token(docs, nothing):
    folder = os.environ["TOKENIZER_DIR"]
    reference = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    pieces = packing.packed_sequences(docs, os.path.join(folder, packing.RANKS)).toPandas()
    ids = {r[0]: [*reference.encode(r[1] or "", add_special_tokens=False).ids, 0] for r in ROWS}
    for r in pieces.itertuples():
        own = ids[None if pd.isna(r.doc_id) else r.doc_id]
        part = own[r.start : r.start + r.length]
        assert (len(own), zlib.crc32(np.array(part, "<u4").tobytes())) == (r.doc_tokens, r.ids_crc32)
    assert pieces["length"].sum() == sum(len(ids[r[0]]) for r in ROWS)
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert (own["offset"] == own["length"].cumsum() - own["length"]).all() and own["length"].sum() <= 1024
    assert packing.packed_sequences(nothing, os.path.join(folder, packing.RANKS)).count() == 0


def test_packing_takes_long_white_space(spark):
    # Made-up texts of little but white space.
    folder = os.environ["TOKENIZER_DIR"]
    texts = {1: "a" + " " * 1_200_000 + "b", 2: "\n" * 2_000_000, 3: "x \t" * 10}
    pieces = packing.packed_sequences(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), os.path.join(folder, packing.RANKS)).collect()
    reference = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for doc, text in texts.items():
        ids = np.array([*reference.encode(text, add_special_tokens=False).ids, 0], "<u4")
        own = sorted((r for r in pieces if r.doc_id == doc), key=lambda r: r.start)
        assert [r.ids_crc32 for r in own] == [zlib.crc32(ids[r.start : r.start + r.length]) for r in own] and sum(r.length for r in own) == len(ids)


def test_first_fit_decreasing_matches_a_plain_search():
    lengths = np.random.default_rng(2).integers(1, 101, 500)
    bins, free = packing.first_fit_decreasing(lengths, 100)[0], []
    for i in np.argsort(-lengths, kind="stable"):
        at = next((b for b, room in enumerate(free) if room >= lengths[i]), len(free))
        free += [100] * (at == len(free))
        free[at] -= lengths[i]
        assert bins[i] == at


def test_archives_give_back_what_was_written(spark, tmp_path):
    # Made-up payloads that hold whole records of their own.
    evil = "x\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc"
    rows = [(1, "u", None), (2, None, ""), (3, "a\r\nb", evil), (4, "u", evil), (5, "u", "WARC/1.1\r\n"), (6, "u", "é" * 50_000 + "\r\n\r\n"), (None, "u", evil)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archives(pages.coalesce(1), str(tmp_path / "some"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        found = warc.read_archives(spark, str(tmp_path / "some")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    digest = lambda text: base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()
    assert {(r.page_id, r.payload_bytes, r.payload_digest) for r in found} == {(p, len((h or "").encode()), digest(h)) for p, _, h in rows}
    assert {r.page_id: r.refers_to for r in found if r.record_type == "revisit"} == {1: 2, 3: 4}
    assert {r.page_id: r.payload for r in found}[6] == rows[5][2]
    warc.write_archives(pages.limit(0), str(tmp_path / "none"))
    assert warc.read_archives(spark, str(tmp_path / "none")).count() == 0


def test_archives_are_read_alike_when_cores_come_and_go(spark, tmp_path):
    # Made-up payloads that hold the magic of a record.
    rows = [(i, "u", f"{i} WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n" * (i % 40)) for i in range(300)]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1), str(tmp_path / "some"))
    settings = {"spark.sql.files.maxPartitionBytes": "20000", "spark.sql.files.openCostInBytes": "1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        found = warc.read_archives(spark, str(tmp_path / "some"))
        spark.conf.set("spark.sql.files.maxPartitionBytes", "7000")  # files are split otherwise from now on
        assert sorted((r.page_id, r.payload_bytes) for r in found.collect()) == [(i, len(h)) for i, _, h in rows]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_statistics_match_brute_force(docs, nothing):
    for r in outliers.judged_documents(docs).collect():
        text = next(x[1] for x in ROWS if x[0] == r.doc_id) or ""
        words, lines, covered = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)], set()
        times = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        for i in range(len(words) - 7):
            if times[tuple(words[i : i + 8])] > 1:
                covered.update(range(i, i + 8))
        symbols = sum(c in "#*$%&|<>" for c in text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered))
        assert r.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
    assert outliers.judged_documents(nothing).count() == 0


def test_estimates_have_about_the_smallest_determinant(spark, tmp_path):
    """Against concentration steps in numpy from 300 random first guesses."""
    rng, names = np.random.default_rng(3), outliers.NAMES
    usual = rng.multivariate_normal([2, 1, 0.5, 0.1], np.diag([0.09, 0.25, 0.16, 0.01]) + 0.02, 160)
    values = np.vstack([usual, rng.normal([5, 4, 3, 0.9], 0.05, (40, 4))])  # a fifth are junk, close together
    found = outliers.usual(spark.createDataFrame([("x", *map(float, row)) for row in values], ["kind", *names]), str(tmp_path)).first()
    slack, core = np.diag([outliers.TOLERANCE[a] ** 2 for a in names]), int(outliers.CORE * len(values))

    def concentrated(some):
        for _ in range(30):
            away = values - some.mean(0)
            distance = np.einsum("ij,jk,ik->i", away, np.linalg.inv(np.cov(some.T, bias=True) + slack), away)
            some = values[np.argsort(distance)[:core]]
        return np.linalg.slogdet(np.cov(some.T, bias=True) + slack)[1]

    least = min(concentrated(values[rng.choice(len(values), 5, replace=False)]) for _ in range(300))
    assert 2 * sum(np.log(found[f"l_{a}_{a}"]) for a in names) < least + 0.1
    assert np.allclose([found[f"m_{a}"] for a in names], usual.mean(0), atol=0.15)


def test_outliers_are_mostly_of_low_quality(spark, mid_dir):
    found = outliers.judged_documents(table(spark, mid_dir, "documents")).filter("NOT base_failed").join(table(spark, mid_dir, "labels"), "doc_id").toPandas()
    assert found[found["quality"] == 1]["kept"].mean() > 0.99
    assert found[found["quality"] == 0]["kept"].mean() < 0.2


def test_small_groups_are_judged_by_their_language(spark):
    # Made-up texts: a large source, and small ones with a document of symbols each.
    rng = np.random.default_rng(3)
    plain = lambda: " ".join(rng.choice(["river", "stone", "a", "letter", "of", "summer", "bread", "went"], 60).tolist() + [str(rng.random())])
    odd = lambda: " ".join("#$%&|<>*"[i % 8] * int(rng.integers(9, 30)) for i in range(60))
    rows = [(i, plain(), "en", "large") for i in range(100)]
    rows += [(1000 + 3 * i + k, odd() if k == 2 else plain(), lang, f"small {i}") for i, lang in enumerate(["en", "en", "en", "de"]) for k in range(3)]
    found = outliers.judged_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).filter("doc_id >= 1000").collect()
    assert {r.doc_id: r.kept for r in found} == {1000 + 3 * i + k: k < 2 for i in range(4) for k in range(3)}


def test_neighbours(spark, mid_dir):
    vectors = table(spark, mid_dir, "embeddings").limit(300)
    odd = spark.createDataFrame([(-1, None), (-2, [0.0] * 64), (-3, [float("nan")] * 64), (-4, [None] * 64), (-5, [1.0]), (None, [1.0] * 64)], "vec_id long, embedding array<float>")
    rows = vectors.toPandas()
    ids, matrix = rows["vec_id"].to_numpy(), np.array(rows["embedding"].tolist(), np.float64)
    found = vector_search.nearest_neighbours(vectors.select("vec_id", "embedding").union(odd), vectors.filter("vec_id % 20 = 0"), 5).toPandas()
    for query, own in found.sort_values("rank").groupby("query_id"):
        score = matrix @ matrix[ids == query][0]
        assert own["vec_id"].tolist() == [i for _, i in sorted(zip(-score, ids)) if i != query][:5]
    assert vector_search.nearest_neighbours(odd, odd).count() == 0


def recall(found: pd.DataFrame, ids: np.ndarray, matrix: np.ndarray, n: int) -> float:
    """The share of true neighbours found; each query must have n, in order, with its exact scores."""
    hits = []
    for query, own in found.sort_values("rank").groupby("query_id"):
        score = matrix @ matrix[ids == query][0]
        near, scores = own["vec_id"].tolist(), own["score"].tolist()
        assert len(set(near)) == n and query not in near and own["rank"].tolist() == list(range(1, n + 1))
        assert np.allclose(scores, [score[ids == i][0] for i in near]) and scores == sorted(scores, reverse=True)
        hits.append(len({i for _, i in sorted((-s, i) for s, i in zip(score, ids) if i != query)[:n]} & set(near)) / n)
    return float(np.mean(hits))


def test_neighbours_in_several_parts(spark, mid_dir):
    vectors = table(spark, mid_dir, "embeddings")
    rows = vectors.dropna(subset=["embedding"]).toPandas()
    found = vector_search.nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0")).toPandas()
    assert found["query_id"].nunique() == (rows["vec_id"] % 20 == 0).sum()
    assert recall(found, rows["vec_id"].to_numpy(), np.array(rows["embedding"].tolist(), np.float64), 20) >= 0.9


def test_parts_within_parts(spark, monkeypatch):
    # Made-up vectors around 40 centres; a third of all rows are copies of one of them.
    monkeypatch.setattr(vector_search, "BRANCHES", 4)
    monkeypatch.setattr(vector_search, "LEAST_ROWS", 100)
    monkeypatch.setattr(vector_search, "MOST_ROWS", 100)
    rng = np.random.default_rng(12)
    matrix = (rng.normal(size=(40, 8))[rng.integers(0, 40, 1500)] + 0.3 * rng.normal(size=(1500, 8))).astype(np.float32)
    matrix[::3] = matrix[0]
    rows = spark.createDataFrame(pd.DataFrame({"vec_id": np.arange(1500), "embedding": matrix.tolist()}), "vec_id long, embedding array<float>")
    found = vector_search.nearest_neighbours(rows, rows.filter("vec_id % 20 = 0"), 10).toPandas()
    assert found["query_id"].nunique() == 75
    assert recall(found, np.arange(1500), matrix.astype(np.float64), 10) >= 0.9


def test_learned_partitions_keep_recall():
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 16))
    rows = centres[rng.integers(0, 12, 3000)] + 0.4 * rng.normal(size=(3000, 16))
    router, ids = vector_search.Router(rows[:2000], 6, 10), np.arange(3000)
    home, visits = router.chances(rows).argmax(1), router.visits(rows[:200])
    q, v, _ = vector_search.nearest(rows, ids, rows[:200], ids[:200], 10)
    assert np.mean([home[b] in visits[a] for a, b in zip(q, v)]) > 0.9
    assert np.mean([len(x) for x in visits]) < 5


@pytest.mark.parametrize("operator, scores, label", [(toxicity, toxicity.toxicity_scores, "toxic"), (quality, quality.quality_scores, "quality")])
def test_classifiers_on_held_out_labels(spark, mid_dir, docs, nothing, operator, scores, label):
    labels = table(spark, mid_dir, "labels")
    found = scores(table(spark, mid_dir, "documents"), labels).join(labels, "doc_id").filter("held_out").toPandas()
    assert (found["predicted"] == found[label]).mean() > 0.9
    assert scores(docs, labels).count() == len(ROWS)
    assert scores(nothing, labels.limit(0)).count() == 0


def test_quality_is_learnt_from_whole_texts(monkeypatch):
    # Made-up texts of 2,000 words.
    rng, seen, train = np.random.default_rng(7), [], subwords.train
    found = pa.array([" ".join(rng.choice(["river", "stone", "garden", "letter"], 2000)) for _ in range(40)])
    def watched(bags, *rest, times=None):
        seen.extend(len(bag) if times is None else times[i].sum() for i, bag in enumerate(bags))
        return train(bags, *rest, times=times) if times else train(bags, *rest)
    monkeypatch.setattr(subwords, "train", watched)
    quality.train(found, np.arange(40) % 2)
    sizes = set()
    for _, data, offsets in subwords.texts.blocks(found):
        _, word, first = subwords.features(data, offsets)
        sizes.update(np.diff(np.searchsorted(np.sort(word), first)).tolist())
    assert seen and set(seen) <= sizes


def test_long_texts_are_read_in_stretches(monkeypatch):
    # Made-up words, some said twice in a row, with long blanks and characters beyond the 16-bit ones.
    rng = np.random.default_rng(9)
    drawn = rng.choice(["river", "stone", "stone", "gärten", "\U00020020x", "\n \t  ", "a"], 4000)
    found = pa.array([" ".join(drawn), " " * 3000, "", "word" * 900, None, " ".join(drawn[:700])])
    model = subwords.Model(rng.normal(size=subwords.BUCKETS).astype(np.float32), 0.1)

    def results():
        blocks = [model.word_sums(data, offsets) for row in range(len(found)) for _, data, offsets in subwords.texts.blocks(found.slice(row, 1))]
        return [x for block in blocks for x in block], [x for bag in subwords.text_bags(found) for x in bag]

    whole = results()
    monkeypatch.setattr(subwords, "STRETCH", 500)
    for before, after in zip(whole, results()):
        assert len(before) == len(after) and all(np.allclose(a, b) for a, b in zip(before, after))


def test_a_text_scores_alike_in_any_company():
    # Made-up words: the second text begins with the word that the first one ends with.
    model = subwords.Model(np.random.default_rng(2).normal(size=subwords.BUCKETS).astype(np.float32), 0.0)
    odds = lambda *rows: np.concatenate([quality.document_odds(model, data, offsets) for _, data, offsets in subwords.texts.blocks(pa.array(rows))])
    assert odds("old river", "river bed")[1] == pytest.approx(odds("river bed")[0])


def test_misspelt_insults_share_vectors():
    # Made-up texts with invented insults.
    rng = np.random.default_rng(6)
    plain = lambda: " ".join(rng.choice(["river", "stone", "garden", "letter", "window", "summer", "bread"], 30))
    texts = [plain() + (" grumblefink " + plain() if i % 4 == 0 else "") for i in range(200)]
    model = toxicity.train(pa.array(texts), np.array([int(i % 4 == 0) for i in range(200)]))
    [(_, data, offsets)] = subwords.texts.blocks(pa.array([plain() + " grumblefinkk " + plain(), plain()]))
    bad, good = model.probability(toxicity.signals(model, data, offsets))
    assert bad > 0.5 > 0.2 > good


def test_article_without_its_surroundings():
    page = """<html><head><title>no</title><script>var a="<p>no</p>"</script></head><body><div id="cookie-banner"><p>We use cookies, as all do.</p></div>
    <header><h1>Site</h1></header><nav><a href=1>Home</a></nav><div class="post-content"><h2>A headline</h2><p>First &amp; long   enough
    to read.</p><div class="ad">Buy it now.</div><p>Short.</p></div><section class="comments"><p>I liked this article a lot.</p></section><footer>&copy; all</footer>"""
    assert main_text.main_text(page) == "A headline\nFirst & long enough to read.\nShort."
    assert [main_text.main_text(x) for x in (None, "", "<p", "<script>x")] == [""] * 4


def test_wrappers_of_the_whole_page_keep_its_article():
    # Made-up pages.
    article = "".join(f"<p>This is sentence number {i} of an article that is long enough to be read.</p>" for i in range(5))
    comments = "<div class=comments>" + "<p>I have a lot to say about this, and none of it is news.</p>" * 9 + "</div>"
    found = main_text.main_text(article)
    assert found.count("\n") == 4
    for page in (f"<form id=page>{article}{comments}</form>", f"<div class='has-sidebar'>{article}<div class=sidebar>Buy it now, it is cheap.</div></div>",
                 f"<form><div class='has-header'><div class='with-menu'>{article}</div>{comments}</div></form>", f"{article}{comments}"):
        assert main_text.main_text(page) == found


def test_links_between_short_paragraphs_take_none_with_them():
    # Made-up news.
    news = ["The council met on Monday.", "Rain is due in the north.", "The bridge opens in May.", "Prices fell a little.", "Two ships left port.", "A school was built."]
    body = "".join(f"<p>{x}</p><a href=/more>Read more</a>" for x in news)
    for name in ("div", "article"):
        assert main_text.main_text(f"<{name}>{body}</{name}>") == "\n".join(news)


def test_time_grows_in_proportion_to_nesting():
    def seconds(page: str) -> float:
        start = time.process_time()
        main_text.main_text(page)
        return time.process_time() - start

    for page in ("<div class=menu>word", "<button>word", "<div class=menu>"):
        assert seconds(page * 20_000 + "</div>" * 20_000) < 5


def test_less_than_signs_after_the_last_tag_are_text():
    text = "The loop ends if t < 5 and x <3, then all is done."
    assert main_text.main_text(text) == main_text.main_text(f"<p>{text}") == main_text.main_text(f"<p>{text} <a href=") == text


def test_minimum_cut_against_all_labellings():
    rng = np.random.default_rng(8)
    for _ in range(30):
        odds, near = rng.normal(size=7), rng.random((7, 7)) * (rng.random((7, 7)) < 0.4)
        cut = main_text.Cut(7)
        for i in range(7):
            cut.join(0, i + 2, max(odds[i], 0))
            cut.join(i + 2, 1, max(-odds[i], 0))
            for j in range(i):
                cut.join(i + 2, j + 2, near[i, j], near[i, j])
        cost = lambda on: sum(max(odds[i], 0) if not on[i] else max(-odds[i], 0) for i in range(7)) + sum(near[i, j] for i in range(7) for j in range(i) if on[i] != on[j])
        assert cost(cut.source_side()) == pytest.approx(min(cost([n >> i & 1 for i in range(7)]) for n in range(128)))


def test_equal_sources_are_drawn_alike_however_many(spark):
    rows = [(i, "one two three four", "en", f"s{i:03}") for i in range(300)]
    found = mixing.mixed_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).toPandas()
    assert found["probability"].to_numpy() == pytest.approx(np.full(300, 0.8))


def test_topics_are_given_or_learnt(spark):
    # Made-up texts of three topics, which share their most common words.
    rng, words = np.random.default_rng(5), [[f"{x}{i}" for i in range(30)] for x in ("cook", "law", "sport")]
    rows = [(i, " ".join([*rng.choice(words[i % 3], 30), *rng.choice(["the", "and", "of"], 30)]), "en", "s", f"t{i % 3}") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, topic string")
    given = mixing.mixed_documents(docs, {"topic": {"t0": 0.5, "t1": 0.25, "t2": 0.25}}, 0.5).toPandas()
    assert (given["topic"] == "t" + (given["doc_id"] % 3).astype(str)).all()
    assert given.groupby("topic")["probability"].first().to_dict() == pytest.approx({"t0": 0.75, "t1": 0.375, "t2": 0.375})
    learnt = mixing.mixed_documents(docs.drop("topic")).toPandas()
    assert learnt.groupby("topic")["doc_id"].agg(lambda x: len(set(x % 3))).max() == 1


def test_topics_are_learnt_from_all_texts(spark, tmp_path):
    # Made-up texts: more than 8,000, in pairs that share a word with no other text.
    docs = spark.createDataFrame([(i, f"pair{i // 2} {'abc'[i % 3]}{i}", "en", "s") for i in range(8100)], "doc_id long, text string, lang string, source string")
    found = mixing.learned_topics(docs, str(tmp_path / "one")).toPandas().set_index("doc_id")["topic"].sort_index()
    assert (found != mixing.NONE).all()
    again = mixing.learned_topics(docs.repartition(7), str(tmp_path / "two")).toPandas().set_index("doc_id")["topic"].sort_index()
    assert found.equals(again)


def test_vocabulary_counts_all_texts(spark):
    # Made-up texts, more than a task counts at a time.
    rng = np.random.default_rng(6)
    rows = [(" ".join(f"w{x}" for x in rng.integers(0, 500, 400)),) for _ in range(6000)]
    held = Counter(word for text, in rows for word in set(text.split()))
    found = mixing.vocabulary(spark.createDataFrame(rows, "text string").coalesce(1))
    assert np.sort(found.rarity) == pytest.approx(np.sort([np.log(len(rows) / n) for n in held.values()]), abs=1e-5)


def test_mix_meets_its_targets(docs, nothing):
    cells = pd.DataFrame({"source": list("aabb"), "lang": list("xyxy"), "n_tokens": [400, 100, 200, 300]})
    aims = {"source": {"a": 0.4, "b": 0.6}, "lang": {"x": 0.5, "y": 0.5}}
    drawn = cells["n_tokens"] * mixing.raked(cells, aims, 0.5)
    for side, shares in aims.items():
        assert (drawn.groupby(cells[side]).sum() / drawn.sum()).to_dict() == pytest.approx(shares)
    assert drawn.sum() == pytest.approx(500)
    assert mixing.mixed_documents(docs).filter("probability BETWEEN 0 AND 1 AND drawn IS NOT NULL").count() == len(ROWS)
    assert mixing.mixed_documents(nothing).count() == 0
