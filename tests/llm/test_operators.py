"""The training-data operators against brute force, exact round trips and held-out accuracy, on small made-up rows."""

from __future__ import annotations

import math
import os
import random
import time
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from tidewatch.llm import (embedding_dedup, html_text, packing, quality_model, quality_rules, sentencepieces, sharding,
                           simhash, suffix_tree_lm, url_templates)
from tidewatch.operators.components import connected_components


@pytest.fixture(scope="session")
def tokenizers() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up rows: null and empty texts, repeated rows, ties, a long text, and extra columns with awkward names."""
    words = [f"word{i % 97}" for i in range(30_000)]
    rows = [(1, "the cat sat on the mat. it was warm"), (2, "the cat sat on the mat. it was warm"), (3, None), (4, ""),
            (5, " \t\n"), (5, " \t\n"), (6, " ".join(words)), (7, "Ünïcode ▁ 漢字 🎉  two  spaces"), (None, "no id"),
            (8, "x" * 5000)]
    return spark.createDataFrame([(i, t, "en" if i != 3 else None, "a", 1, 2, 3) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, size int, id int, row int")


def test_shards_balance_bytes_and_keep_equal_texts_together(spark, odd_docs):
    rng = random.Random(1)
    rows = [(i, "copy" if i % 3 == 0 else "x" * rng.randrange(400, 600) + str(i)) for i in range(3000)]
    got = sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), 4).toPandas()
    sizes = got.groupby("shard")["size"].sum()
    assert sizes.max() < 1.02 * sizes.min()
    for _, part in got.groupby("shard"):
        assert sorted(part["slot"]) == list(range(len(part)))
    alone = got[got["text_crc32"] != zlib.crc32(b"copy")]
    assert alone.groupby("text_crc32")["shard"].nunique().max() == 1
    odd = sharding.assign_shards(odd_docs, 4).toPandas()
    assert len(odd) == 10 and odd.groupby("text_crc32")["shard"].nunique().max() == 1
    assert sharding.assign_shards(odd_docs.limit(0)).count() == 0


def test_url_parts_rules_and_learned_templates(spark):
    rules = [("allow", "org/"), ("block", "bad.org/x/")]
    urls = ["HTTP://WWW.Bad.ORG/x/1?q", "https://bad.org/y#z", "https://a.net", None, "no scheme", "s://h?x://y/z"]
    rows = [(i, u) for i, u in enumerate(urls)]
    # Labelled pages of one host: /spam/N/a is blocked and /news/N/a allowed; /spam/N/b has no rule of its own.
    rules += [("block", "site.net/spam/1"), ("allow", "site.net/news/")]
    rows += [(100 + i, f"http://site.net/spam/{1 if i < 30 else 2}{i}") for i in range(40)]
    rows += [(200 + i, f"http://site.net/news/{i}") for i in range(40)]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    got = {r["id"]: r for r in url_templates.judge_urls(pages, rules).collect()}
    assert len(got) == len(rows)
    assert (got[0]["host"], got[0]["path"], got[0]["rule"]) == ("www.bad.org", "/x/1", "bad.org/x/")
    assert (got[1]["rule"], got[1]["verdict"]) == ("org/", "allow")
    assert [(got[i]["host"], got[i]["path"]) for i in (2, 3, 4, 5)] == [("a.net", ""), ("", ""), ("", ""), ("h", "")]
    assert got[135]["rule"] is None and got[135]["verdict"] == "block" and got[135]["template"] == "/spam/*"
    assert url_templates.judge_urls(pages.limit(0), rules).count() == 0


def test_url_templates_tell_deep_branches_apart(spark):
    rules = [("block", "site.net/a/b/c/d/spam/x"), ("allow", "site.net/a/b/c/d/news/")]
    rows = [(i, f"http://site.net/a/b/c/d/spam/{'xy'[i >= 30]}/{i}") for i in range(40)]
    rows += [(100 + i, f"http://site.net/a/b/c/d/news/{i}") for i in range(40)]
    rows += [(200, "http://long.net" + "/a" * 500)]
    got = {r["id"]: r for r in url_templates.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).collect()}
    assert len(got) == len(rows) and got[35]["rule"] is None
    assert got[35]["template"].startswith("/*/*/*/*/spam/") and got[135]["template"] == "/*/*/*/*/news/*"
    assert got[5]["purity"] > 0.8 > 0.2 > got[135]["purity"]
    assert got[200]["template"] == "/*" * 500


def test_pieces_round_trip_and_match_the_library_as_a_unigram_model(spark, tokenizers, odd_docs):
    path = os.path.join(tokenizers, "piece_bpe_32k.model")
    for chunk in (1 << 15, 64):
        parts = sentencepieces.encode(odd_docs.where("doc_id is not null").dropDuplicates(["doc_id"]), path,
                                      chunk_chars=chunk).withColumn("decoded", sentencepieces.decode(path)).toPandas()
        joined = parts.sort_values(["id", "part"]).groupby("id")["decoded"].agg("".join)
        want = {r["doc_id"]: r["text"] or "" for r in odd_docs.collect() if r["doc_id"]}
        assert joined.to_dict() == want

    vocabulary = sentencepieces.load_vocabulary(path, True)
    # The library's search gives the ids of the plain search, also for marks, unknown characters and long stretches.
    for text in ("Hello world, this is tokenization", "several ordinary words in a row", "antidisestablishment", "a ▁ b",
                 "漢字 🎉\n\t  x", " " * 2000 + "end " * 500, "🎉" * 1500, "ab" * 5000):
        swapped = (" " + text).translate(sentencepieces.SWAP)
        ids = np.frombuffer(vocabulary.encode(swapped), "<i4")
        assert vocabulary.decode(ids.tolist()) == " " + text
        units = [vocabulary.unit[u][0] for u in sentencepieces.UNITS.findall(swapped)]
        assert len(ids) == len(b"".join(units)) // 4
        if "🎉" not in text:
            best = sum(vocabulary.unit[u][1] for u in sentencepieces.UNITS.findall(swapped))
            assert vocabulary.id_scores[ids].sum() == best or "▁" in text


def test_chunk_matrices_give_the_best_score_of_the_whole_text(tokenizers):
    vocabulary = sentencepieces.load_vocabulary(os.path.join(tokenizers, "piece_bpe_32k.model"), True)
    rng = random.Random(2)
    for text in ("".join(rng.choice("abcde") for _ in range(400)),
                 "".join(rng.choice("therain▁") for _ in range(400))):
        cuts, reach = range(0, 400, 50), vocabulary.reach
        matrices = [vocabulary.transfer(text[a:a + 50 + reach - 1], 50) for a in cuts]
        states = sentencepieces.boundary_states(matrices)
        assert sum(int(m[a, b]) for m, a, b in zip(matrices, states, states[1:])) == vocabulary.solve(text)[1]


def test_packing_covers_every_id_once_with_little_padding(spark, tokenizers, odd_docs):
    tokenizer = pytest.importorskip("tokenizers").Tokenizer.from_file(os.path.join(tokenizers, "byte_bpe_50k.json"))
    ranks = os.path.join(tokenizers, "byte_bpe_50k.tiktoken")
    docs = odd_docs.where("doc_id is not null").dropDuplicates(["doc_id"]).coalesce(1)
    got = packing.pack_documents(docs, ranks, capacity=256, block_tokens=4096).toPandas()
    made_up = ["one<|endoftext|>two", "<|endoftext|>" + " " * 150_000 + "<|endoftext|>", "a" + " " * 2_000_000 + "b",
               "\n" * 1_500_000, "x" + "\u3000" * 1_200_000 + "\n y", " " * 120_000 + "\tz"]
    encoding, _ = packing.load_encoding(ranks)
    for text in made_up:
        assert packing.encode_text(encoding, text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    for row in docs.collect():
        mine = got[got["doc_id"] == row["doc_id"]].sort_values("start")
        ids = np.frombuffer(b"".join(mine["ids"]), "<u4").tolist()
        assert ids == tokenizer.encode(row["text"] or "", add_special_tokens=False).ids + [1]
        assert mine["start"].tolist() == [0, *mine["length"].cumsum()[:-1]]
        assert set(mine["doc_tokens"]) == {len(ids)}
    for _, one in got.sort_values("offset").groupby("sequence_id"):
        assert one["length"].sum() <= 256 and one["offset"].tolist() == [0, *one["length"].cumsum()[:-1]]
    assert got.groupby("sequence_id")["padding"].first().sum() < 0.05 * got["length"].sum()


def test_cuts_are_optimal():
    rng = random.Random(3)
    for _ in range(50):
        positions = [0, *sorted(rng.sample(range(1, 60), 20))]
        penalties = [rng.choice([0, 2, 5]) for _ in positions]
        if max(np.diff(positions)) > 12:
            continue
        cost, _ = packing.choose_cuts(positions, penalties, 12)
        best = [0.0]
        for j in range(1, len(positions)):
            best.append(min(best[i] + 12 - positions[j] + positions[i] + penalties[j]
                            for i in range(j) if positions[j] - positions[i] <= 12))
        assert cost == best


def test_page_text_keeps_layout_and_drops_hidden_parts():
    page = ("<html><head><title>T</title><body><h1>A &amp; B</h1>x <b>y</b><p>one<p>two<ul><li>a<li>b<ol><li>c</ol></ul>"
            "<div style='display:none'>no</div><table><tr><th>Name<th>N<tr><td>fig jam<td>2</table><script>1<2</script>z")
    assert html_text.render(page) == (
        "A & B\n\nx y\n\none\n\ntwo\n\n- a\n- b\n  1. c\n\nName     N\nfig jam  2\n\nz")
    assert html_text.render("") == "" and html_text.render("a < b") == "a < b"
    assert html_text.render("<div>" * 20_000 + "deep") == "deep"


def test_page_text_hides_by_attributes_and_shows_drawings_and_formulas():
    shown = ("<p title='A hidden gem'>a</p>", '<p aria-label="Show hidden items">a</p>', "<p data-x='style=display:none'>a",
             "<p style='backface-visibility:hidden'>a", "<p class=hidden>a", "<p style='display:none;display:block'>a")
    assert [html_text.render(p) for p in shown] == ["a"] * len(shown)
    hidden = ("<p hidden>a</p>", "<p id=x HIDDEN=''>a", "<p style=display:none>a", '<p style="color:red; Visibility : hidden">a',
              "<p style='display:none!important;display:block'>a")
    assert [html_text.render(p) for p in hidden] == [""] * len(hidden)
    assert html_text.render("<p>so <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math> holds</p>") == (
        "so x=2 holds")
    chart = ("<p>Sales<svg><title>T</title><desc/><defs><text>no</text></defs><path d='M0 0'/><g><text>May</text>"
             "<text>June <tspan>2</tspan></text></g></svg><p>end")
    assert html_text.render(chart) == "Sales\nMay\nJune 2\n\nend"
    assert html_text.render("<svg><defs/><g><p>text after an unclosed drawing") == "text after an unclosed drawing"


def test_page_text_reads_markup_errors_like_a_browser():
    cases = {
        "<p title=Bob's>one</p><p>two</p><p>it's three</p>": "one\n\ntwo\n\nit's three", "<p title=Bob's>one": "one",
        "<p \"x'>a</p>b": "a\n\nb", "<p title='1>2'>a": "a", "a<b c=\"d>e": "a", "a</>b</ x>c<!-->d<!--x--!>e": "abcde",
        "<div style='visibility:hidden'>no <b style='visibility:visible'>yes</b> no</div>": "yes",
        "<div hidden>no<b style='visibility:visible'>no": ""}
    assert {page: html_text.render(page) for page in cases} == cases
    for part in ("<a", "<a b='", "<a =x ", "<!--", "</", "<a b=\"c"):
        started = time.perf_counter()
        html_text.render("t" + part * 200_000)
        assert time.perf_counter() - started < 10


def test_table_cells_over_several_columns_and_rows_stay_aligned():
    page = ("<table><tr><th colspan=2>Wide heading<th>C<tr><td>a<td>b<td>c<tr><td rowspan=2>r<td>x<td>y<tr><td>p<td>q</table>")
    assert html_text.render(page) == ("Wide heading  C\na  b          c\nr  x          y\n   p          q")
    words = " ".join(["word"] * 30)
    lines = html_text.render(f"<table><tr><td>{words}<td>b<tr><td>s<td>t</table>").split("\n")
    assert lines[0].index("b") == lines[-1].index("t") and " ".join(lines).split().count("word") == 30


def test_language_scores(spark, odd_docs):
    got = suffix_tree_lm.score_documents(odd_docs, F.col("doc_id") % 2 == 0).toPandas()
    rows = [(r["doc_id"], (r["text"] or "").encode().lower().split() + [b""]) for r in odd_docs.collect()]
    counts = Counter(w for i, words in rows if i is not None and i % 2 == 0 for w in words)
    total = sum(counts.values())
    want = sorted(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words) for _, words in rows)
    assert sorted(got["base_score"]) == pytest.approx(want)
    assert set(got["train_tokens"]) == {total} and (got["score"] < 0).all()
    assert suffix_tree_lm.score_documents(odd_docs, F.lit(False))["score", "n_known"].agg(F.sum("n_known")).first()[0] == 0


def test_tree_distributions_sum_to_one(spark):
    rng = random.Random(4)
    docs = spark.createDataFrame([(" ".join(rng.choice(["a b", "c d", "a c"]) for _ in range(50)),) for _ in range(60)],
                                 "text string")
    table, totals = suffix_tree_lm.train(docs, suffix_tree_lm.count_words(docs))
    tree = {r["key"]: r for r in table.collect()}

    def key(run):
        if len(run) == 1:
            return int(np.uint64(xxhash.xxh64_intdigest(run[0])).astype(np.int64))
        return int(suffix_tree_lm.run_keys(np.array([key(run[:-1])]), np.array([key(run[1:])]))[0])

    def adds(run, what):
        return tree[key(run)][what] if key(run) in tree else 0.0

    assert adds([b"a"], "after") and sum(r["word"] for r in tree.values()) == 5
    for history in ([b"a", b"b"], [b"b", b"a"], [b"c", b"c"], [b" "], [b"d", b"a", b"c", b"d"]):
        ends = [history[i:] for i in range(len(history))]
        after = sum(adds(e, "after") for e in ends)
        known = [after + adds([w], "own") + sum(adds([*e, w], "own") for e in ends) for w in (b"a", b"b", b"c", b"d", b"")]
        assert sum(10 ** x for x in known) + 10 ** after * totals.unseen == pytest.approx(1, abs=1e-6)


def test_rare_words_have_contexts_of_their_own(spark):
    rng = random.Random(8)
    # Made-up texts: one phrase of rare words, ten times among 100,000 other tokens.
    texts = [" ".join(f"w{rng.randrange(300)}" for _ in range(1000)) for _ in range(100)]
    texts = [t + " amber birch cedar dune elm" * (i % 10 == 0) for i, t in enumerate(texts)]
    texts += ["amber birch cedar dune elm", "elm dune cedar birch amber"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    score = {r["id"]: r["score"] for r in suffix_tree_lm.score_documents(docs, F.col("doc_id") < 100).collect()}
    assert score[100] > score[101] + 10


def test_language_scores_in_rounds(spark, monkeypatch):
    rng = random.Random(9)
    rows = [(i % 50 or None, " ".join(f"w{min(rng.randrange(40), rng.randrange(40))}" for _ in range(rng.randrange(60))))
            for i in range(200)]
    docs = spark.createDataFrame([*rows, *rows[:9], (7, None)], "doc_id long, text string")
    training = F.col("doc_id") % 3 > 0

    def scores():
        scored = suffix_tree_lm.score_documents(docs, training)
        # Each round's shuffles are over and deleted.
        assert "Exchange" not in scored._jdf.queryExecution().executedPlan().toString()
        return sorted(([r["id"] or 0, *r[2:]] for r in scored.collect()))

    at_once = scores()
    monkeypatch.setattr(suffix_tree_lm, "LISTED", 1)  # no run is broadcast
    in_rounds = scores()
    assert len(in_rounds) == len(rows) + 10
    assert np.array(in_rounds) == pytest.approx(np.array(at_once))


def test_classifier_on_held_out_rows(spark, odd_docs):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    rows = [(i, " ".join(word() + ("###" if i % 4 == 0 else "") for _ in range(40)), int(i % 4 != 0)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    weights = quality_model.train(docs.select("doc_id", "text"), docs.where("doc_id < 300"))
    held = docs.where("doc_id >= 300")
    right = held.where((quality_model.score(held, weights) >= 0.5).cast("int") == F.col("quality")).count()
    assert right >= 98
    assert odd_docs.select(quality_model.score(odd_docs, weights).alias("s")).where("s between 0 and 1").count() == 10


def test_classifier_without_labels_or_rows_scores_one_half(spark, odd_docs):
    docs = odd_docs.withColumn("_id", F.lit("mine"))
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, quality int")
    for texts, known in ((docs, labels), (docs, labels.limit(0)), (docs.limit(0), labels)):
        weights = quality_model.train(texts, known)
        assert {r[0] for r in docs.select(quality_model.score(docs, weights)).collect()} == {0.5}
    assert quality_model.train(docs, spark.createDataFrame([(i, 1) for i in range(1, 8)], "doc_id long, quality int")).any()


def test_near_duplicates_keep_columns_of_any_name(spark):
    docs = spark.createDataFrame([(1, "a b c d", 5, "x"), (2, "a b c d", 6, "y")], "doc_id long, text string, _row int, _ROW_ string")
    assert [tuple(r) for r in simhash.keep_first(docs).collect()] == [(1, "a b c d", 5, "x")]
    assert simhash.keep_first(docs.limit(0)).count() == 0


def test_pipeline_classifier_learns_from_documents_that_are_gone(spark, tmp_path):
    words = "river stone letter garden window paper summer bridge music kitchen".split()
    pick = random.Random(3)
    # Made-up texts: even ids hold mixed words, odd ids the same word over and over.
    texts = [" ".join(pick.choices(words, k=30)) if i % 2 == 0 else " ".join([pick.choice(words) + "x"] * 30)
             for i in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    docs.select("doc_id", (1 - F.col("doc_id") % 2).cast("int").alias("quality")).write.parquet(
        f"{tmp_path}/labels.parquet")
    left = docs.where("doc_id % 2 = 0 or doc_id = 7")
    kept = corpus_pipeline.classify(spark, left, str(tmp_path))
    assert sorted(r.doc_id for r in kept.collect()) == list(range(0, 200, 2))


def test_near_duplicates_match_all_pairs(spark, odd_docs):
    rng = random.Random(6)
    base = [rng.getrandbits(64) for _ in range(200)]
    prints = [b ^ sum(1 << k for k in rng.sample(range(64), rng.randrange(0, 5))) for b in base for _ in range(3)]
    rows, keys = simhash.bucket_keys(np.array(prints, np.uint64))
    buckets = {i: set(keys[rows == i].tolist()) for i in range(len(prints))}
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3:
                assert buckets[i] & buckets[j]
    got = simhash.near_duplicates(odd_docs).toPandas()
    assert len(got) == 10 and set(got[got["id"] == 2]["component_id"]) == {1}
    assert set(got[got["id"].isin([3, 4, 5])]["component_id"]) == {3}
    kept = [r["doc_id"] for r in simhash.keep_first(odd_docs).collect()]
    assert sorted(i for i in kept if i) == [1, 3, 6, 7, 8]


def test_rows_that_share_an_id_are_judged_each_by_itself(spark):
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(60)) for x in "abcd")
    rows = [(1, a), (2, a), (2, b), (3, c), (3, d), (None, d), (None, "x y z"), (None, "x y z")]
    kept = simhash.keep_first(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, kept)) == Counter([(1, a), (2, b), (3, c), (3, d), (None, "x y z")])


def test_components(spark):
    edges = [(i, i + 1) for i in range(50)] + [(100, 90), (90, 95), (7, 7), (200, 200)]
    got = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert {r["node"]: r["component"] for r in got.collect()} == {**{i: 0 for i in range(51)}, 90: 90, 95: 90, 100: 90}


def test_rule_counts_and_certified_cutoffs(spark, odd_docs):
    text = "a b c d e f g h x a b c d e f g h y\n\nq\nq\n #$%"
    got = spark.createDataFrame([(text,)], "text string").select(quality_rules.text_counts().alias("c")).first()["c"]
    assert (got["n_words"], got["n_symbols"], got["n_dup_lines"], got["n_repeat_words"]) == (21, 3, 1, 16)
    assert odd_docs.select(quality_rules.text_counts().alias("c")).where("c.n_words >= 0").count() == 10
    rows = [("big", 0.0, True)] * 300 + [("big", 3.0, False)] * 20 + [("big", 0.9, True)] * 30
    rows += [("small", 0.0, True)] * 20 + [("small", 3.0, False)] * 20
    labelled = spark.createDataFrame(rows, "stratum string, severity double, good boolean")
    assert [tuple(r) for r in quality_rules.certified_cutoffs(labelled).collect()] == [("big", 2.0)]
    tail = spark.range(1).select(quality_rules.binomial_tail(F.lit(3).cast("long"), F.lit(40).cast("long"), 0.1)).first()[0]
    assert tail == pytest.approx(sum(math.comb(40, i) * 0.1 ** i * 0.9 ** (40 - i) for i in range(4)))


def test_cutoffs_of_many_strata(spark):
    counts = """named_struct('n_words', 100L, 'word_chars', 500L, 'n_symbols', if(id % 20 = 0, 100L, 0L), 'n_capitals', 0L,
                'n_dup_lines', 0L, 'n_lines', 1L, 'n_repeat_words', 0L) as counts"""
    counted = spark.range(1200 * 20).selectExpr("id as doc_id", "cast(id div 20 as string) as lang", counts)
    labels = spark.range(1200 * 20).selectExpr("id as doc_id", "if(id % 20 = 0, 0, 1) as quality")
    cutoffs = quality_rules.fit_cutoffs(counted, labels, max_false_rejection=0.5)
    assert cutoffs.count() == 1200
    more = counted.unionByName(counted.limit(1).withColumn("lang", F.lit(None).cast("string")))
    judged = quality_rules.add_cutoff(more, cutoffs)
    kept = judged.where(quality_rules.passes(F.col("counts"), F.col("cutoff")))
    assert judged.count() == 24_001 and kept.count() == 1200 * 19 + 1


def test_vector_links_match_all_pairs(spark):
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(20, 16))
    vectors = (centres[rng.integers(0, 20, 300)] + 0.12 * rng.normal(size=(300, 16))).tolist()
    vectors[5] = vectors[4]
    rows = [(i, v) for i, v in enumerate(vectors)]
    rows += [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, [1.0])]
    got = embedding_dedup.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>"),
                                          block_rows=64).toPandas().set_index("id").sort_index()
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    links = unit @ unit.T >= 0.95
    assert got.loc[range(300), "n_links"].tolist() == (links.sum(axis=1) - 1).tolist()
    assert (got.loc[900:, "n_links"] == 0).all() and got.loc[900:, "component_id"].tolist() == [900, 901, 902, 903, 904]


def test_unrelated_vectors_are_copied_and_multiplied_little(spark, monkeypatch):
    travelled = []

    def store(df, name, store=embedding_dedup.materialize):
        stored = store(df, name)
        if name == "tiles":
            travelled.append(stored.agg(F.sum("rows")).first()[0])
        return stored

    monkeypatch.setattr(embedding_dedup, "materialize", store)
    one = spark.range(0, 20_000, 1, 4).select(
        F.col("id").alias("vec_id"), F.array(*[F.randn(i).cast("float") for i in range(64)]).alias("embedding"))
    longer = one.where("vec_id < 50").selectExpr("vec_id + 100000", "transform(embedding, x -> float(x * 3))")
    got = embedding_dedup.near_duplicates(one.union(longer)).where("n_links > 0").toPandas().sort_values("id")
    assert got["id"].tolist() == [*range(50), *range(100_000, 100_050)]
    assert (got["n_links"] == 1).all() and got["component_id"].tolist() == 2 * list(range(50))
    assert travelled[0] < 12 * 20_050

    vectors = np.random.default_rng(3).normal(size=(4096, 64))
    axes, full = np.eye(64), []
    monkeypatch.setattr(embedding_dedup, "_unit", lambda v, unit=embedding_dedup._unit: (full.append(len(v)), unit(v))[1])
    assert not list(embedding_dedup.linked_pieces(vectors, vectors, axes, 0.95, same=True))
    assert sum(full) < 20 * len(vectors)


def test_vector_tiles_in_pieces_and_rounds_find_every_link(spark, monkeypatch):
    for name, value in (("PIECE", 16), ("LEAST_BYTES", 1), ("COPIES", 2)):
        monkeypatch.setattr(embedding_dedup, name, value)
    rng = np.random.default_rng(5)
    rows = np.repeat(rng.normal(size=(60, 12)), 4, axis=0) + rng.normal(scale=0.15, size=(240, 12))
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "vec_id long, embedding array<double>")
    rounds = []
    monkeypatch.setattr(embedding_dedup, "materialize", lambda df, name, store=embedding_dedup.materialize: (
        rounds.append(name), store(df, name))[1])
    got = embedding_dedup.near_duplicates(vectors, block_rows=40).toPandas().set_index("id").sort_index()
    unit = rows / np.linalg.norm(rows, axis=1)[:, None]
    assert got["n_links"].tolist() == ((unit @ unit.T >= 0.95).sum(axis=1) - 1).tolist()
    assert rounds.count("links") > 1
