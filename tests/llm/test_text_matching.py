"""Benchmark overlap, importance resampling and spelling variants against brute force."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from eventfold.llm import decontamination, importance, spelling
from eventfold.llm.runtime import prepare
from eventfold.llm.text import alphanumeric_words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
# The extra columns have names that the operators use themselves.
SCHEMA = "doc_id long, text string, row string, n string, rank string, item string"


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").translate(UPPER))


def invented(seed: int, words: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("ba be bi Do du ka é 7".split(), k=rng.randint(1, 3))) for _ in range(words)]


ITEMS = [
    (1, " ".join(invented(1, 40))), (2, " ".join(invented(2, 25))), (10, " ".join(invented(1, 40))), (3, "Short, one!"),
    (4, None), (5, " .,- "), (None, " ".join(invented(6, 12))), (7, "x y x y x y x y x y x y x y"), (2, " ".join(invented(2, 25))),
    (8, "你好 世界 a b c d e"),
]


@pytest.fixture(scope="module")
def docs(spark):
    prepare(spark)
    one, two = invented(1, 40), invented(2, 25)
    texts = [
        None, "", " \n.,", "short ONE", "one short", " ".join(one), "\n".join(one[3:13]), " ".join(one[3:12]),
        " ".join(invented(50, 30) + one[20:34] + invented(51, 5) + one[:10] + two), "x, y; " * 9, "y x " * 5,
        "pre " + " ".join(invented(6, 12)), "你好　世界 你好 世界 a b c d e f", "a" * 100_000,
        " ".join(invented(60, 60_000) + two[2:20] + ["Short", "one"]),
    ]
    texts += [" ".join(invented(100 + i, 10 + 3 * i)) for i in range(20)]
    rows = [(i, t, "x", "x", "x", "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[8], (None, texts[5], "x", "x", "x", "x")], SCHEMA)


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame(ITEMS, "item_id long, text string")


def in_order(rows) -> list[tuple]:
    return sorted((tuple(r) for r in rows), key=lambda r: tuple((x is None, x) for x in r))


def overlap(text: str | None) -> tuple[int, int, list[str]]:
    words, found = words_of(text), {}
    hit = [False] * len(words)
    places = {}
    for item_id, item in ITEMS:
        wanted = words_of(item)
        n = min(len(wanted), 10)
        if n not in places:
            places[n] = {}
            for i in range(len(words) - n + 1):
                places[n].setdefault(tuple(words[i:i + n]), []).append(i)
        for j in range(len(wanted) - n + 1 if n else 0):
            for i in places[n].get(tuple(wanted[j:j + n]), []):
                hit[i:i + n] = [True] * n
                found[item_id] = True
    return len(words), sum(hit), sorted(str(i) for i in found if i is not None)


def test_overlaps_equal_comparing_every_window(docs, items):
    got = decontamination.contamination(docs, items).collect()
    expected = []
    for row in docs.collect():
        n_words, n_hit, ids = overlap(row["text"])
        digest = hashlib.sha256(",".join(ids).encode()).hexdigest()
        expected.append((row["doc_id"], n_words, n_hit, len(ids), digest, n_hit > 0))
    assert in_order(got) == in_order(expected)
    assert sum(r["contaminated"] for r in got) >= 8


def test_a_full_bitmap_changes_nothing(docs, items, monkeypatch):
    expected = in_order(decontamination.contamination(docs, items).collect())
    full = np.full((1 << decontamination.FILTER_BITS) // 8, 255, np.uint8)
    monkeypatch.setattr(decontamination, "fingerprint_bitmap", lambda _: full)
    assert in_order(decontamination.contamination(docs, items).collect()) == expected


def test_contaminated_documents_are_dropped_whole(docs, items):
    kept = decontamination.clean_documents(docs, items)
    assert kept.columns == docs.columns
    assert in_order((r["doc_id"],) for r in kept.collect()) == in_order(
        (r["doc_id"],) for r in docs.collect() if overlap(r["text"])[1] == 0)


def test_overlaps_of_empty_tables(docs, items):
    assert decontamination.contamination(docs.limit(0), items).collect() == []
    assert {r["n_hit"] for r in decontamination.contamination(docs, items.limit(0)).collect()} == {0}


@pytest.mark.parametrize("length", range(1, 11))
def test_equal_runs_have_equal_least_hashes(length):
    hashes = np.random.default_rng(length).integers(0, 1 << 63, 50).astype(np.uint64)
    apart = np.concatenate([hashes[:3], hashes[20:20 + length], hashes[7:9]])
    assert decontamination.least_hashes(hashes, length)[20] == decontamination.least_hashes(apart, length)[3]
    assert len(decontamination.least_hashes(hashes[:length - 1], length)) == 0


def test_ngram_crcs_from_prefixes():
    words = alphanumeric_words(pa.array(["Ab c", "", "déf " + "x" * 5000 + " 12 3", "z"]))
    spelled = [w.decode() for w in words.array().to_pylist()]
    texts = words.text_of_word().tolist()
    prefixes = importance.running_crcs(words)
    for n in (1, 2, 3):
        runs = [i for i in range(len(texts) - n + 1) if texts[i] == texts[i + n - 1]]
        crcs, of = importance.ngram_crcs(words, n, *prefixes)
        assert crcs.tolist() == [crc32(" ".join(spelled[i:i + n]).encode()) for i in runs]
        assert of.tolist() == [texts[i] for i in runs]


def resampled(docs: list[tuple], target: list[str | None]) -> list[tuple]:
    def features(text):
        words = words_of(text)
        return [crc32(" ".join(words[i:i + n]).encode()) % 10_000 for n in (1, 2) for i in range(len(words) - n + 1)]

    corpus, wanted = (Counter(b for t in texts for b in features(t)) for texts in ([t for _, t in docs], target))
    s_all, t_all = sum(corpus.values()), sum(wanted.values())
    scored = []
    for doc_id, text in docs:
        found = features(text)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * (s_all + 10_000) / ((corpus[b] + 1) * (t_all + 10_000)))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        scored.append((doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), len(words_of(text))))
    ranked = sorted((r for r in scored if r[4] >= 20), key=lambda r: (-r[3], r[0] is None, r[0]))
    rest = [r for r in scored if r[4] < 20]
    return [(*r[:4], i + 1 if i < len(ranked) * 25 // 100 else None) for i, r in enumerate(ranked)] + [(*r[:4], None) for r in rest]


def test_resampling_equals_weighing_every_feature(docs, items):
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()]
    got = importance.resample(docs, items).collect()
    assert in_order(got) == in_order(resampled(rows, [t for _, t in ITEMS]))
    assert any(r["rank"] for r in got)


def test_resampling_empty_tables(docs, items):
    assert importance.resample(docs.limit(0), items).collect() == []
    assert len(importance.resample(docs, items.limit(0)).collect()) == docs.count()


def test_ranks_follow_the_order_over_all_ranges(spark):
    rows = spark.range(1000).selectExpr("id", "id % 7 AS score")
    got = importance.ranked(rows, rows["score"].desc(), rows["id"]).collect()
    assert [r["rank"] for r in sorted(got, key=lambda r: (-r["score"], r["id"]))] == list(range(1, 1001))


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def spelling_groups(docs: list[tuple]) -> list[tuple]:
    counts = Counter()
    for doc_id, text in docs:
        for run in LETTERS.findall(text or ""):
            run = run.translate(UPPER)
            h = crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            counts[run if h % 97 else run[:h % len(run)] + run[h % len(run) + 1:]] += 1
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    close = {w: [v for v in words if near(w, v)] for w in words}
    form = {}
    for word, others in close.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[word] = best if best and words[best] >= 2 * words[word] else None

    def root(word):
        return root(form[word]) if form[word] else word

    return [(w, form[w], root(w), n, len(close[w]), words.get(form[w])) for w, n in words.items()]


@pytest.mark.parametrize("block_letters", [40, spelling.BLOCK_LETTERS])
def test_variants_equal_comparing_all_words(spark, monkeypatch, block_letters):
    monkeypatch.setattr(spelling, "BLOCK_LETTERS", block_letters)
    rng = random.Random(5)
    stems = ["".join(rng.choices("abcdeÀé", k=rng.randint(3, 8))) for _ in range(30)]
    texts = [None, "", "1 2 3", *["ÀÉÿ×xyz" * 400] * 3]
    texts += ["zwrede " * 5 + "zwrode " * 2 + "zwrodi "] * 4  # the last leads to the first through the second
    for _ in range(150):
        words = rng.choices(stems, [1 / (i + 1) for i in range(30)], k=40)
        for i in range(0, 40, 5):  # words with a letter changed, added or lost
            at = rng.randrange(len(words[i]))
            words[i] = words[i][:at] + rng.choice(["", "b", "É", words[i][at] * 2]) + words[i][at + 1:]
        texts.append(rng.choice([" ", "-", "Ā", "0"]).join(words).title())
    rows = [(i if i != 9 else None, t) for i, t in enumerate(texts)]
    rows.append(rows[-1])
    frame = spark.createDataFrame([(*r, "x", "x") for r in rows], "doc_id long, text string, word string, n string")
    expected = spelling_groups(rows)
    assert in_order(spelling.variants(frame).collect()) == in_order(expected)
    assert any(form and form != root for _, form, root, *_ in expected)


def test_variants_of_an_empty_table(docs):
    assert spelling.variants(docs.limit(0)).collect() == []
