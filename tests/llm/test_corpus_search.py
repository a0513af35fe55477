"""Token alignment, ranked search and repeated word passages against plain versions, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from countyflow.llm import alignment, decontaminate, factors, search
from countyflow.llm.perfect_hash import PerfectHash

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
ODD_TEXTS = [
    None, "", " ", "  ", "a", "a ", "\n", "\na b", "a \n b", "it's 's don't", "<s> a</s> <|endoftext|> <unk>", "日本語 テキスト", "é ﬁ ①",
    "▁ x", "tab\t\tb c", "1234 5 67,890.12!?  ...", "a\x00b \x1f c", "\x85 q", "🙂🙂 👩‍👩‍👧", "<0x0A> b", " \t lead", "w" * 3000 + " z",
    "a　b c  d", "\r\n\r\n x", "the the the", "The THE the",
]


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def table(spark, rows):
    """The texts with columns whose names the operators use themselves, and a row without an identifier."""
    schema = "doc_id long, text string, term string, score int, a string, places string, shard int"
    return spark.createDataFrame([(*r, "x", 1, "y", "z", 2) for r in [*rows, (None, "lost text")]], schema).repartition(3)


def plain_alignment(texts: dict) -> dict:
    import sentencepiece
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    byte_of = {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in printable)}

    def piece(i):
        text = second.id_to_piece(i)
        return bytes([int(text[3:5], 16)]) if second.is_byte(i) else text.replace("▁", " ").encode()

    def spans(tokens):
        ends = np.cumsum([len(t) for t in tokens]).tolist()
        return list(zip([0, *ends], ends))

    found, holders = {}, Counter()
    for i, text in texts.items():
        a = first.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        data_a, data_b = [bytes(byte_of[c] for c in first.id_to_token(x)) for x in a], [piece(x) for x in b]
        if not text or not b"".join(data_a) == f" {text}".encode() == b"".join(data_b):
            found[i] = None
            continue
        spans_a, spans_b = spans(data_a), spans(data_b)
        links = [(x, y) for x, (p, q) in zip(a, spans_a) for y, (r, s) in zip(b, spans_b) if p < s and r < q]
        groups, start = [], 0
        for end in sorted({e for _, e in spans_a} & {e for _, e in spans_b}):
            sides = [",".join(str(x) for x, (p, _) in zip(ids, at) if start <= p < end) for ids, at in ((a, spans_a), (b, spans_b))]
            groups.append("|".join(sides))
            start = end
        found[i] = len(a), len(b), groups, links
        holders.update(set(links))
    most = defaultdict(int)
    for (x, _), n in holders.items():
        most[x] = max(most[x], n)
    return {
        i: (0, 0, 0, 0, 0, 0, "") if f is None
        else (f[0], f[1], len(f[2]), len(f[3]), sum(holders[x] == most[x[0]] for x in f[3]), sum(holders[x] for x in f[3]), digest(";".join(f[2])))
        for i, f in found.items()
    }


@pytest.mark.parametrize("at_once", [None, 100])
def test_alignment_matches_a_plain_version(spark, monkeypatch, at_once):
    """Also when the counts are looked up part by part."""
    if at_once:
        monkeypatch.setattr(alignment, "PAIRS_AT_ONCE", at_once)
        monkeypatch.setattr(alignment, "PAIRS_PER_BLOCK", 40)
    texts = dict(enumerate(ODD_TEXTS))
    found = {r[0]: tuple(r)[1:] for r in alignment.align_tokens(table(spark, texts.items())).collect()}
    assert found == plain_alignment(texts)
    assert alignment.align_tokens(table(spark, []).limit(0)).count() == 0


def test_long_texts_are_encoded_in_parts(monkeypatch):
    text = " ".join(random.Random(1).choices(["word", "it's", "x,y", "é", "12\t3", "a  b", "\n"], k=3000))
    files = alignment.tokenizer_files()
    encode_a, encode_b = alignment._byte_tokenizer(files[0])[0], alignment._piece_tokenizer(files[1])[0].encode
    monkeypatch.setattr(alignment, "_SEGMENT", 500)
    parts = list(alignment._segments(text))
    assert len(parts) > 10
    assert [i for p in parts for i in encode_a(p)] == encode_a(f" {text}")
    assert [i for p in parts for i in encode_b(p[1:])] == encode_b(text)


@pytest.mark.parametrize("size", [0, 1, 63, 5000])
def test_perfect_hash_numbers_keys_without_gaps(size):
    keys = np.random.default_rng(size).choice(10 * size + 1, size, replace=False)
    number = PerfectHash.of(keys)
    assert number.size == size and sorted(number(keys).tolist()) == list(range(size))
    assert len(number(keys + 10 * size + 1)) == size


def plain_search(texts, items, most):
    counts = [(i, Counter(re.findall(search.TERM, (t or "").translate(LOWER)))) for i, t in texts]
    filled, total = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    holders = Counter(term for _, c in counts for term in c)
    result = set()
    for item, text in items:
        scores = []
        for i, c in counts:
            norm = 50 + 50 * sum(c.values()) * filled // total
            score = 0
            for term in set(re.findall(search.TERM, (text or "").translate(LOWER))):
                weight = math.floor(1000 * math.log((2 * filled + 2) / (2 * holders[term] + 1)))
                score += weight * (10**9 * c[term] // (1000 * c[term] + 20 * norm))
            scores.append((-score, i))
        result |= {(item, n + 1, i, -s) for n, (s, i) in enumerate(sorted(scores)[:most]) if s}
    return result


def test_search_matches_a_plain_version(spark, monkeypatch):
    """Over many shards and groups of items, with ties, common words, and lists of several blocks."""
    monkeypatch.setattr(search, "SHARD_BYTES", 20_000)
    monkeypatch.setattr(search, "ITEMS_TOGETHER", 3)
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdé9", k=rng.randint(1, 5))) for _ in range(300)]
    texts = list(enumerate(ODD_TEXTS)) + [(100 + i, " ".join([*rng.choices(words[:20], k=30), *rng.choices(words, k=rng.randint(1, 60))])) for i in range(700)]
    texts += [(2000 + i, texts[200][1]) for i in range(60)]
    items = [(i, " ".join(rng.choices(words, k=rng.randint(1, 12)))) for i in range(8)] + [(20, None), (21, "zzz unknown"), (22, texts[200][1]), (23, "The a")]
    found = search.search(table(spark, texts), spark.createDataFrame(items, "item_id long, text string"), 50)
    assert {tuple(r) for r in found.collect()} == plain_search(texts, items, 50)
    assert search.search(table(spark, []).limit(0), spark.createDataFrame(items, "item_id long, text string")).count() == 0


def test_block_bounds_spare_decompression():
    """Documents found through a rare term are corrected by a common one without reading all of its blocks."""
    docs = np.arange(64_000)
    norm = np.full(len(docs), 100)

    def postings(weight, where, tf):
        rows = np.flatnonzero(where)
        blocks = np.arange(0, len(rows), search.BLOCK)
        sizes, cuts = np.diff(np.append(blocks, len(rows))), np.array([0, len(blocks)])
        packed = [search._packed(v, blocks, sizes, cuts) for v in (rows - np.repeat(rows[blocks], sizes), tf[rows])]
        maxima = np.maximum.reduceat(search.impact(tf[rows], norm[rows]), blocks)
        widths = np.stack([p[0] for p in packed], 1).astype(np.uint8)
        row = {"weight": weight, "postings": len(rows), "firsts": rows[blocks].astype("<i4").tobytes(), "maxima": maxima.astype("<i4").tobytes()}
        return search._List(row | {"widths": widths.tobytes(), "docs": packed[0][1].tobytes(), "tfs": packed[1][1].tobytes()}, norm)

    tf = np.where(docs % 1000 == 0, 40, 1)
    rare, common = postings(9000, docs % 800 == 0, tf), postings(10, docs >= 0, tf)
    ids, scores = search.best_documents([common, rare], docs, 10)
    exact = 10 * search.impact(tf, norm) + 9000 * search.impact(tf, norm) * (docs % 800 == 0)
    order = np.lexsort((docs, -exact))[:10]
    assert ids.tolist() == order.tolist() and scores.tolist() == exact[order].tolist()
    assert rare.every is not None and common.every is None


def plain_factors(texts: dict) -> dict:
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in texts.items()}
    first, result = {}, {}
    for i in sorted(words):
        for k in range(len(words[i]) - 19):
            first.setdefault(tuple(words[i][k : k + 20]), (i, k))
    for i, found in words.items():
        keep = [True] * len(found)
        for k in range(len(found) - 19):
            if first[tuple(found[k : k + 20])] < (i, k):
                keep[k : k + 20] = [False] * 20
        result[i] = len(found), keep.count(False), digest(" ".join(w for w, kept in zip(found, keep) if kept))
    return result


def test_repeated_words_match_a_plain_version(spark, monkeypatch):
    monkeypatch.setattr(factors, "WORDS_TOGETHER", 700)
    rng = random.Random(2)
    passages = [[rng.choice("abcdefgh") + rng.choice("xyzé") for _ in range(rng.choice([10, 19, 20, 21, 25, 33, 60]))] for _ in range(12)]
    texts = dict(enumerate(ODD_TEXTS))
    for i in range(250):
        parts = [rng.choice(passages)[rng.randrange(3) :] if rng.random() < 0.8 else [f"Z{rng.randrange(99)}"] for _ in range(rng.randrange(7))]
        texts[100 + i] = "\n ".join(" ".join(p) for p in parts)
    texts |= {500: "x " * 100, 501: " ".join(str(k % 40) for k in range(5000)), 502: "Aa " * 30, 503: "aA " * 30, 504: texts[120]}
    found = {r[0]: tuple(r)[1:] for r in factors.repeated_words_report(table(spark, texts.items())).collect()}
    assert found == plain_factors(texts)
    assert sum(removed for _, removed, _ in found.values()) > 1000
    assert factors.repeated_words_report(table(spark, []).limit(0)).count() == 0


def test_removed_words_and_copies_of_a_row(spark):
    passage = " ".join(f"w{k}" for k in range(24))
    rows = [(1, f"a b {passage}"), (2, f"{passage} c"), (2, f"{passage} c"), (3, f"x {passage} y {passage}")]
    found = factors.drop_repeated_words(table(spark, rows)).orderBy("doc_id").collect()
    assert [r["kept"] for r in found] == [f"a b {passage}", "c", "c", "x y"]
    assert [[tuple(s) for s in r["removed"]] for r in found] == [[], [(0, 24)], [(0, 24)], [(1, 25), (26, 50)]]
    assert found[0]["n_words"] == 26


def benchmark_items(rng, count, sizes):
    words = ["".join(rng.choices("abcdefghij", k=4)) for _ in range(3000)]
    return [(i, " ".join(rng.choices(words, k=rng.choice(sizes)))) for i in range(count)], words


def test_benchmark_windows_match_a_plain_version(spark, monkeypatch):
    """All windows against all items, in texts with whole, edited and damaged items; parts are short, so items lie across them."""
    monkeypatch.setattr(decontaminate, "PART", 64)
    monkeypatch.setattr(decontaminate, "COMPARED_AT_ONCE", 100)
    rng = random.Random(8)
    items, words = benchmark_items(rng, 25, [4, 16, 30, 80])
    texts = []
    for i in range(100):
        parts = rng.choices(words, k=rng.randint(0, 60))
        for _, item in rng.sample(items, rng.randint(0, 3)):
            copy = item.split()
            for _ in range(rng.choice([0, 0, 1, 2, 4])):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            parts += copy + rng.choices(words, k=rng.randint(0, 40))
        texts.append((i, " ".join(parts)))

    def grams(found):
        size = min(5, len(found))
        return Counter(tuple(found[k : k + size]) for k in range(len(found) - size + 1))

    wanted = {}
    for i, text in texts:
        found = text.split()
        for item_id, item in items:
            goal = item.split()
            for k in range(max(1, len(found) - len(goal) + 1)):
                window = grams(found[k : k + len(goal)]) if found else Counter()
                shared = (window & grams(goal)).total()
                value = shared / (window.total() + grams(goal).total() - shared)
                if value >= 0.8 and value > wanted.get((i, item_id), (0, 0))[0]:
                    wanted[i, item_id] = value, k
    got = {(r[0], r[1]): (r[2], r[3]) for r in decontaminate.contaminated(table(spark, texts), spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert len(wanted) > 40 and set(got) <= set(wanted)
    assert len(got) >= 0.98 * len(wanted)
    assert all(got[k][0] == pytest.approx(wanted[k][0]) for k in got if got[k][1] == wanted[k][1])


def test_a_text_made_of_benchmark_items_takes_little_memory():
    items, _ = benchmark_items(random.Random(9), 800, [40])
    text = " ".join(item for _, item in items)
    search_batches = decontaminate._search_items([*items], 5, 0.8)
    batch = pa.RecordBatch.from_pydict({"doc_id": pa.array([1]), "text": pa.array([text])})
    tracemalloc.start()
    found = sum(len(b) for b in search_batches(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == 800 and peak < 100 << 20
