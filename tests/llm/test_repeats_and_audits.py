"""Repeated passages, source divergence and filter orders against brute force, on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import pandas as pd
import pytest

from tidewatch.llm import divergence, filter_audit, run_index

WORD = re.compile("[^\x20\x09-\x0D]+")
TERM = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def text_rows(spark, rows):
    """Made-up documents with extra columns whose names the operators use inside."""
    return spark.createDataFrame([(*r, 1, 2, 3, "x") for r in rows],
                                 "doc_id long, text string, lang string, source string, row int, id int, n int, part string")


@pytest.fixture(scope="module")
def passages():
    """Made-up texts with shared passages, copies, periods, a null, an empty and a very long text, ties and a missing id."""
    rng = random.Random(5)

    def words(n):
        return " ".join("".join(rng.choices("abcdeé漢", k=rng.randrange(2, 8))) for _ in range(n))

    shared, other = words(60), words(60)
    texts = [words(40) + shared + words(rng.randrange(30)) for _ in range(25)]
    texts += [shared, shared, shared[5:], other[:230], other[20:] + other[20:], "ab " * 300, "x" * 500, "x" * 199, "x" * 199,
              None, "", words(20_000) + shared[:250], shared[:100] + "#" + shared[101:]]
    return [(i if i != 3 else None, t, "en", "a") for i, t in enumerate(texts)]


def kept_bytes(texts):
    """Each text without the bytes of 200-byte strings that start twice or more."""
    starts = Counter(t[i:i + 200] for t in texts for i in range(len(t) - 199))
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - 199):
            if starts[t[i:i + 200]] > 1:
                gone[i:i + 200] = b"\1" * 200
        yield bytes(b for b, g in zip(t, gone) if not g), sum(gone), len(re.findall(b"\1+", bytes(gone)))


@pytest.mark.parametrize("crowded", [run_index.CROWDED, 3])
def test_repeated_passages_are_removed_byte_for_byte(spark, passages, monkeypatch, crowded):
    monkeypatch.setattr(run_index, "CROWDED", crowded)
    got = {r["id"]: r for r in run_index.remove_repeats(text_rows(spark, passages)).collect()}
    texts = [(t or "").encode() for _, t, _, _ in passages]
    for (i, *_), text, (kept, removed, spans) in zip(passages, texts, kept_bytes(texts)):
        row = got[i]
        assert (row["n_bytes"], row["n_removed"], row["n_spans"]) == (len(text), removed, spans)
        assert bytes(row["kept"]) == kept and row["kept_sha256"] == hashlib.sha256(kept).hexdigest()
    assert run_index.remove_repeats(text_rows(spark, passages).limit(0)).count() == 0


def test_index_finds_every_long_match_between_segments():
    rng = random.Random(2)
    base = bytes(rng.choices(b"ab\0\xff", k=1500))
    for _ in range(10):
        segments = []
        for _ in range(12):
            at = rng.randrange(1200)
            segment = bytearray(base[at:at + rng.randrange(200, 368)])
            segment[rng.randrange(len(segment))] = rng.choice(b"abc")
            segments.append(bytes(segment))
        for segment, spans, (kept, *_) in zip(segments, run_index.long_matches(segments), kept_bytes(segments)):
            left = bytearray(segment)
            for a, b in reversed(spans):
                del left[a:b]
            assert bytes(left) == kept


def test_strings_of_crowded_anchors_travel_packed_and_cover_one_span_of_each_segment():
    rng = random.Random(6)
    # Made-up segments around one anchor, with few different ends, so that some strings repeat.
    segments = [bytes(rng.choices(b"ab", k=4)) + b"-" * 80 + bytes(range(100, 132)) + b"+" * 80 + bytes(rng.choices(b"ab", k=9))
                for _ in range(60)] + [bytes(range(200))]
    pieces = pd.DataFrame({"anchor": 7, "content": range(len(segments)), "bytes": segments})
    packed = pd.concat(run_index._pack_windows(iter([pieces[:30], pieces[30:]]), 2))
    assert len(packed) <= 4
    found = pd.concat(run_index._repeated_windows(group) for _, group in packed.groupby("part"))
    spans = found.groupby("content").agg({"from": "min", "to": "max"})
    starts = Counter(s[i:i + 200] for s in segments for i in range(len(s) - 199))
    want = {}
    for content, s in enumerate(segments):
        often = [i for i in range(len(s) - 199) if starts[s[i:i + 200]] > 1]
        if often:
            want[content] = (often[0], often[-1] + 200)
    assert want and {c: (r["from"], r["to"]) for c, r in spans.iterrows()} == want


def test_source_divergence_equals_sums_over_every_term(spark):
    rng = random.Random(3)
    vocabulary = ["the", "The", "naïve", "漢字", *[f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(150)]]
    rows = [(i, " 1-".join(rng.choices(vocabulary[rng.randrange(100):], k=rng.randrange(40))), rng.choice(["en", "fr", None]),
             rng.choice([*"abcdefghijk", None])) for i in range(400)]
    rows += [(900, None, "en", "silent"), (901, "few words", "xx", "a"), (902, "", "xx", "b"), (902, "", "xx", "b")]
    got = {tuple(r) for r in divergence.source_divergence(text_rows(spark, rows)).collect()}

    counts, held = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]
        counts[lang or "", source or ""].update(terms)
        held[lang or ""].update(set(terms))
    want = set()
    for lang, docs in held.items():
        kept = [t for t, n in docs.items() if n >= 10]

        def shares(count, kept=kept):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10 ** 9 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept}

        sources = {s: c for (of, s), c in counts.items() if of == lang}
        p, q = {s: shares(c) for s, c in sources.items()}, shares(sum(sources.values(), Counter()))
        for s in sources:
            pairs = [(-sum((p[s][t] - p[o][t]) ** 2 // (p[s][t] + p[o][t]) for t in kept), o.encode()) for o in p if o != s]
            terms = [(-((p[s][t] - q[t]) ** 2 // (p[s][t] + q[t])), t.encode()) for t in kept
                     if sources[s][t] and p[s][t] > q[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:10])):
                want |= {(lang, s, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(items)}
    assert got == want
    assert divergence.source_divergence(text_rows(spark, rows).limit(0)).count() == 0


def test_filter_orders_equal_running_the_filters_one_by_one(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choices([f"w{i}" for i in range(rng.choice([60, 900]))], k=rng.choice([50, 150])))
             + rng.choice(["", " #", " é" + "Q" * 90]) for _ in range(120)]
    rows = [(i, rng.choice(texts), rng.choice(["en", "fr", None]), "a") for i in range(300)]
    rows += [(400, None, "en", "a"), (401, "", "en", "a"), (5, rows[5][1], "fr", "a"), (None, rows[7][1], "en", "a")]
    labels = [(i, rng.randrange(2), rng.randrange(2)) for i in range(0, 300, 2)]
    counts = filter_audit.count_failures(text_rows(spark, rows),
                                         spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    got = {tuple(r) for r in filter_audit.audit_orders(counts).collect()}

    first = {}
    for i, text, *_ in rows:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    known = {i: (q == 1, t == 1) for i, q, t in labels}
    failing = defaultdict(list)
    for i, text, lang, _ in rows:
        text = text or ""
        words = WORD.findall(text)
        fails = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search("[#$%&*|]", text)),
                 "E": i is not None and first[text] < i}
        failing[lang or ""].append(({f for f in fails if fails[f]}, *known.get(i, (False, False))))
    want = set()
    for part, docs in failing.items():
        steps, removed_by = [], Counter()
        for order in permutations("ABCDE"):
            left = docs
            for step, f in enumerate(order):
                gone = [d for d in left if f in d[0]]
                redundant = sum(f in d[0] for d in docs) - len(gone)
                left = [d for d in left if f not in d[0]]
                removed_by[f] += len(gone)
                steps.append((f, (part, "".join(order), step + 1, len(left), len(gone), redundant,
                                  sum(d[0] == {f} for d in docs), sum(d[1] for d in gone), sum(d[2] for d in gone))))
        want |= {(*row, removed_by[f]) for f, row in steps}
    assert got == want
    assert filter_audit.audit_orders(counts.limit(0)).count() == 0
