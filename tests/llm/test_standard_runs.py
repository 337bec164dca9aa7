"""The standard runs over the stored tables: columns, folds and counts against plain Python, and the whole pipeline."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

import corpus_pipeline
from tidewatch.llm import quality_rules, queries

WORD = re.compile("[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def documents(spark, odd):
    return {r["doc_id"]: r for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}


@pytest.fixture(scope="module")
def tokenizer():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return pytest.importorskip("tokenizers").Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))


def typed(df, columns: str) -> list:
    """The rows, after checking that the first columns have these names and types."""
    assert [f"{n} {t}" for n, t in df.dtypes][:columns.count(",") + 1] == columns.split(", ")
    return df.collect()


def fold(doc_id: int, parts: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % parts


def test_shards_hold_equal_bytes_and_equal_texts(spark, odd, documents):
    rows = typed(queries.shard_documents(spark, odd),
                 "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, grown_shard int")
    assert {r["doc_id"] for r in rows} == set(documents) and len(rows) == len(documents)
    homes, slots, sizes = defaultdict(set), defaultdict(list), Counter()
    for r in rows:
        text = (documents[r["doc_id"]]["text"] or "").encode()
        assert (r["size"], r["text_crc32"], r["law"]) == (len(text) + 1, zlib.crc32(text), "bytes")
        homes[text].add(r["shard"])
        slots[r["shard"]].append(r["slot"])
        sizes[r["shard"]] += r["size"]
    assert all(len(h) == 1 for h in homes.values()) and set(slots) <= set(range(16))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) < 1.1 * min(sizes.values())


def test_url_parts_and_fixed_rules(spark, odd):
    pages = {r["page_id"]: r["url"] for r in spark.read.parquet(f"{odd}/pages.parquet").collect()}
    rows = typed(queries.filter_urls(spark, odd), "page_id bigint, host string, path string, rule string, verdict string")
    assert {r["page_id"] for r in rows} == set(pages) and len(rows) == len(pages)
    for r in rows:
        found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", pages[r["page_id"]] or "")
        host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")
        fitting = []
        for verdict, rule in queries.URL_RULES:
            name, _, start = rule.partition("/")
            if ("." + host).endswith("." + name) and path.startswith("/" + start):
                fitting.append((len(rule), rule, verdict))
        assert (r["host"], r["path"]) == (host, path)
        assert r["verdict"] in ("allow", "block") and (r["rule"], r["verdict"]) == (
            max(fitting)[1:] if fitting else (None, r["verdict"]))


def test_sequences_hold_every_token_once(spark, odd, documents, tokenizer):
    rows = typed(queries.pack_sequences(spark, odd), "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, "
                                                     "doc_tokens bigint, sequence_id bigint, offset bigint")
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert set(pieces) == set(documents)
    for doc_id, mine in pieces.items():
        ids = np.array(tokenizer.encode(documents[doc_id]["text"] or "", add_special_tokens=False).ids + [1], "<u4")
        at = 0
        for r in sorted(mine, key=lambda r: r["start"]):
            assert (r["start"], r["doc_tokens"]) == (at, len(ids))
            assert r["ids_crc32"] == zlib.crc32(ids[at:at + r["length"]].tobytes())
            at += r["length"]
        assert at == len(ids)
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 2048


def test_classifier_learns_without_the_held_out_fold(spark, sf01):
    labels = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{sf01}/labels.parquet").collect()}
    rows = typed(queries.classify_quality(spark, sf01), "doc_id bigint, held_out boolean, score double, predicted int")
    assert all(r["held_out"] == (fold(r["doc_id"], 3) == 1) and r["predicted"] == (r["score"] >= 0.5) for r in rows)
    held = [(r["score"], labels[r["doc_id"]]) for r in rows if r["held_out"] and labels.get(r["doc_id"]) is not None]
    good, bad = ([s for s, label in held if label == wanted] for wanted in (1, 0))
    right = sum((g > b) + (g == b) / 2 for g in good for b in bad)
    assert bad and right > 0.95 * len(good) * len(bad)


def test_rule_counts_of_whole_texts(spark, odd, documents):
    rows = typed(queries.apply_quality_rules(spark, odd), "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, "
                                                          "n_dup_lines bigint, n_repeat_words bigint, base_failed boolean, kept boolean")
    assert len(rows) == len(documents)
    for r in rows:
        text = documents[r["doc_id"]]["text"] or ""
        words = WORD.findall(text)
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        often, repeated = Counter(windows), set()
        for i, window in enumerate(windows):
            if often[window] > 1:
                repeated |= set(range(i, i + 8))
        lines = [line for line in text.split("\n") if WORD.search(line)]
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        assert tuple(r)[1:7] == (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)),
                                 len(lines) - len(set(lines)), len(repeated), failed)
        assert not (failed and r["kept"])


def test_cutoff_report_counts_what_the_rules_reject(spark, sf01):
    labels = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{sf01}/labels.parquet").collect()}
    langs = {r["doc_id"]: r["lang"] or "" for r in spark.read.parquet(f"{sf01}/documents.parquet").select(
        "doc_id", "lang").collect()}
    expected = {lang: Counter() for lang in langs.values()}
    for r in queries.apply_quality_rules(spark, sf01).where("not base_failed").collect():
        kind = {1: "good", 0: "bad"}.get(labels.get(r["doc_id"]))
        for name, rejected in (("texts", "rejected"), (kind, f"{kind}_rejected")):
            expected[langs[r["doc_id"]]].update({name: 1, rejected: int(not r["kept"])})
    rows = queries.report_rule_cutoffs(spark, sf01).collect()
    assert {r["lang"] for r in rows} == set(expected) and len(rows) == len(expected)
    assert any(r["cutoff"] for r in rows)
    for r in rows:
        counts = expected[r["lang"]]
        assert all(r[c] == counts[c] for c in ("texts", "rejected", "good", "good_rejected", "bad", "bad_rejected"))
        assert r["false_rejection_rate"] == (counts["good_rejected"] / counts["good"] if counts["good"] else None)
        assert r["cutoff"] is not None or r["rejected"] == 0


def test_cutoff_report_of_an_empty_table(spark, odd):
    nothing = queries.count_texts(spark, odd).limit(0)
    labels = spark.read.parquet(f"{odd}/labels.parquet")
    cutoffs = quality_rules.fit_cutoffs(nothing, labels)
    assert quality_rules.cutoff_report(nothing, labels, cutoffs).count() == 0


def test_language_scores_leave_one_fold_out(spark, odd, documents):
    rows = typed(queries.score_language(spark, odd), "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, "
                                                     "train_tokens bigint, base_score double, score double")
    assert all(r["held_out"] == (fold(r["doc_id"], 7) == 2) for r in rows) and len(rows) == len(documents)


def test_whole_pipeline_keeps_clean_documents(spark, odd, documents, tokenizer):
    rows = corpus_pipeline.run(spark, odd).collect()
    kept = {r["doc_id"] for r in rows}
    texts = [documents[i]["text"] for i in kept]
    assert 0.5 * len(documents) < len(kept) < len(documents) and len(set(texts)) == len(texts)
    assert all(len(WORD.findall(t or "")) >= 20 for t in texts)
