"""Each text operator against a plain version of itself on small rows made up for the tests, odd rows included."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from countyflow.llm import chat, decontaminate, exact, jaccard, jobs, language, lines, order, packing, personal, repeats, texts as text_helpers, tokens

SCHEMA = "doc_id long, text string, lang string, node string, keys int"


def digest(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def lowered(text: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


@pytest.fixture(scope="module")
def texts() -> dict[int | None, str | None]:
    """Made-up texts: shared passages, copies, near copies, empty, NULL, white space and one long text."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(400)]
    passages = [" ".join(rng.choices(words, k=rng.randint(5, 60))) for _ in range(12)]
    rows: dict[int | None, str | None] = {}
    for i in range(120):
        parts = [rng.choice(passages) if rng.random() < 0.5 else " ".join(rng.choices(words, k=rng.randint(1, 50))) for _ in range(rng.randint(1, 5))]
        rows[i * 7 % 131] = "\n".join(parts)
    for i, source in enumerate([3, 10, 17, 24]):
        rows[200 + i] = rows[source].upper() if i % 2 else rows[source]
        edited = rows[source].split(" ")
        edited[len(edited) // 2] = "changed"
        rows[210 + i] = " ".join(edited)
    rows |= {300: None, 301: "", 302: " \t\n ", 303: "x", 304: "X", 305: "ab cd", 306: passages[0] * 30, 307: "a" * 3000, 308: "a" * 51, 309: "12 34 !?"}
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with columns whose names operators use themselves, and one row without an identifier."""
    rows = [(i, t, "aa" if i % 2 else None, "n", 1) for i, t in texts.items()] + [(None, "no identifier", None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def rows_by_id(df) -> dict:
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def expected_lines(texts: dict, least: int = 40, min_docs: int = 5) -> dict:
    key = lambda line: lowered(line.strip(" \t\n\x0b\x0c\r"))
    holders = defaultdict(set)
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    result = {}
    for i, text in texts.items():
        all_lines = (text or "").split("\n")
        kept = [x for x in all_lines if len(key(x)) < least or len(holders[key(x)]) < min_docs or max(holders[key(x)]) == i]
        result[i] = (len(all_lines), len(all_lines) - len(kept), digest("\n".join(kept)))
    return result


def test_lines_match_a_plain_version(docs, texts, none):
    assert rows_by_id(lines.line_report(docs)) == expected_lines(texts)
    assert lines.line_report(none).count() == 0
    cleaned = lines.LineIndex.of(docs).clean(docs)
    assert cleaned.columns == [*docs.columns, "n_lines", "n_dropped"]
    assert cleaned.where("doc_id IS NULL").first()["text"] == "no identifier"


def test_line_index_forgets_removed_documents(spark, docs, texts):
    first, second = docs.where("doc_id < 60"), docs.where("doc_id >= 60")
    index = lines.LineIndex.of(first).insert(second)
    cleaned = index.clean(docs.where("doc_id IS NOT NULL")).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256))
    assert rows_by_id(cleaned) == expected_lines(texts)
    index = index.remove(second.select("doc_id"))
    cleaned = index.clean(first).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256))
    assert rows_by_id(cleaned) == expected_lines({i: t for i, t in texts.items() if i < 60})


def test_cuckoo_filter_never_loses_a_key():
    keys = np.random.default_rng(1).integers(0, 1 << 63, 90_000).astype(np.uint64)
    held = lines.CuckooFilter()
    held.add(keys[:20_000])
    assert held.may_hold(keys[:20_000]).all() and not held.full
    assert held.may_hold(keys[20_000:]).mean() < 0.01
    held.remove(keys[:10_000])
    assert held.may_hold(keys[10_000:20_000]).all() and held.may_hold(keys[:10_000]).mean() < 0.01
    held.add(keys[20_000:])
    assert held.full and held.may_hold(keys).all()


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80), (1, 50)])
def test_components_match_all_pairs(docs, texts, none, words, percent):
    sets = {}
    for i, text in texts.items():
        found = lowered(text or "").split()
        size = min(words, len(found))
        sets[i] = {tuple(found[k : k + size]) for k in range(len(found) - size + 1)} if found else set()
    component = {i: i for i in texts}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    for _ in texts:
        before = dict(component)
        for a, b in links:
            component[a] = component[b] = min(component[a], component[b])
        if before == component:
            break
    assert links
    assert rows_by_id(jaccard.similar_components(docs, words, percent)) == {i: (len(sets[i]), component[i]) for i in texts}
    assert jaccard.similar_components(none, words, percent).count() == 0


def test_words_longer_than_a_segment_stay_whole(spark):
    giant = "xyz" * text_helpers.SEGMENT
    rows = [(1, f"a b {giant}"), (2, f"a b {giant[:-1]}"), (3, f"{giant} c\n{giant}"), (4, f"A  b {giant} ")]
    hashes = [h.tolist() for h in text_helpers.word_hashes(pa.array([text for _, text in rows]))]
    assert [len(h) for h in hashes] == [3, 3, 3, 3]
    assert hashes[0] == hashes[3] and hashes[2][0] == hashes[2][2] == hashes[0][2] != hashes[1][2]
    found = rows_by_id(jaccard.similar_components(spark.createDataFrame(rows, "doc_id long, text string"), 3, 90))
    assert found == {1: (1, 1), 2: (1, 2), 3: (1, 3), 4: (1, 1)}


def random_families(seed, families, size, shingles):
    """Sets of shingle hashes, each family a base set with some of its shingles exchanged."""
    random = np.random.default_rng(seed)
    sets = []
    for _ in range(families):
        base = random.integers(0, 1 << 63, shingles).astype(np.uint64)
        for _ in range(size):
            one = base.copy()
            changed = random.integers(0, shingles, random.integers(0, shingles // 8))
            one[changed] = random.integers(0, 1 << 63, len(changed)).astype(np.uint64)
            sets.append(np.unique(one))
    return sets


@pytest.mark.parametrize("shingles", [40, 5000])
def test_tree_finds_every_link_or_enough_to_connect_them(shingles):
    sets = random_families(2, 4, 25, shingles)
    sizes = np.array([len(s) for s in sets])
    packed = [s.astype(np.uint16 if len(s) <= jaccard.SHORT_SET else np.uint32).tobytes() for s in sets]
    marked = jaccard.MarkedSets(packed, sizes)
    links = {(i, j) for j in range(100) for i in range(j) if 10 * (n := len(np.intersect1d(sets[i], sets[j]))) >= 9 * (sizes[i] + sizes[j] - n)}
    every = {tuple(sorted(p)) for p in jaccard.tree_pairs(marked, np.arange(100), 90, every=True)}
    assert 20 < len(links) and links <= every and len(every - links) <= 0.05 * len(links)

    def groups(pairs):
        label = list(range(100))
        for a, b in pairs:
            label = [label[a] if x == label[b] else x for x in label]
        return {frozenset(i for i in range(100) if label[i] == x) for x in label}

    connecting = list(jaccard.tree_pairs(marked, np.arange(100), 90))
    assert len(connecting) < 100 and groups(connecting) == groups(every)
    assert list(jaccard.tree_pairs(marked, np.zeros(100, int), 90)) == []


def test_pairs_found_in_a_family_grow_with_its_size(spark):
    """2,000 texts that all resemble each other give fewer pairs than texts, not millions."""
    sets = random_families(5, 1, 2000, 60)
    rows = [(i, len(s), s.astype(np.uint16).tobytes()) for i, s in enumerate(sets)]
    marks = spark.createDataFrame(rows, "node long, n_shingles long, marks binary")
    places = marks.selectExpr("7L AS hub", "0 AS i", "0 AS j", "node")
    labels = spark.createDataFrame([], "node long, component long")
    assert 1000 < jaccard._search(places, labels, marks, 90).count() < 2000


def test_repeats_match_a_plain_version(docs, texts, none):
    encoded = {i: (t or "").encode() for i, t in texts.items()}
    first = {}
    for i in sorted(encoded):
        for p in range(len(encoded[i]) - 49):
            first.setdefault(encoded[i][p : p + 50], i)
    expected = {}
    for i, data in encoded.items():
        gone = bytearray(len(data))
        for p in range(len(data) - 49):
            if first[data[p : p + 50]] < i:
                gone[p : p + 50] = b"\1" * 50
        spans = sum(1 for k, g in enumerate(gone) if g and (k == 0 or not gone[k - 1]))
        expected[i] = (len(data), sum(gone), spans, digest(bytes(b for b, g in zip(data, gone) if not g)))
    assert rows_by_id(repeats.repeats_report(docs)) == expected
    assert repeats.repeats_report(none).count() == 0
    # Strings whose rows are spread over several batches give the same result.
    rows_per_batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = docs.sparkSession.conf.get(rows_per_batch)
    docs.sparkSession.conf.set(rows_per_batch, "3")
    try:
        assert rows_by_id(repeats.repeats_report(docs)) == expected
    finally:
        docs.sparkSession.conf.set(rows_per_batch, before)


def test_languages_of_held_out_documents(spark, sample, none):
    table = spark.read.parquet(f"{sample}/documents.parquet")
    found = language.language_report(table).join(table.select("doc_id", "lang"), "doc_id").where("held_out AND lang IS NOT NULL").toPandas()
    assert len(found) > 100 and (found.lang == found.lang_pred).mean() > 0.97
    model = language.train(table)
    by_lang = {r["lang"]: r["text"] for r in table.where("n_chars > 2000").groupBy("lang").agg(F.first("text").alias("text")).collect()}
    mixed = by_lang["en"][:1500] + " " + by_lang["de"][:1500]
    odd = spark.createDataFrame([(1, mixed), (2, None), (3, ""), (4, "12 + 3 — !"), (5, "9f3kq zzxqj 77xkcd qqqzx " * 9)], "doc_id long, text string")
    rows = {r["doc_id"]: r for r in language.identify(odd, model).collect()}
    assert set(rows[1]["mixture"]) == {"en", "de"} and abs(rows[1]["mixture"]["en"] - 0.5) < 0.15
    assert [rows[i]["lang_pred"] for i in (2, 3, 4)] == ["und"] * 3 and rows[5]["noise"] > 0.5
    assert language.identify(none, model).count() == 0
    untrained = language.train(none)
    assert {r["lang_pred"] for r in language.identify(odd, untrained).collect()} == {"und"}


def test_benchmark_items_are_found_whole_or_edited(spark, docs, texts, none):
    item = " ".join(f"w{i}" for i in range(60))
    edited = item.replace("w30", "other")
    rows = [(1, f"before {item} after"), (2, edited), (3, " ".join(item.split()[:30])), (4, "w1 w2 w3 only"), (5, None), (6, "tiny item")]
    items = spark.createDataFrame([(7, item), (8, "tiny item"), (9, None), (10, "")], "item_id long, text string")
    found = decontaminate.contaminated(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(1, 7), (2, 7), (6, 8)}
    assert {r["doc_id"]: r["start_word"] for r in found}[1] == 1
    assert decontaminate.contaminated(docs, items).count() == decontaminate.contaminated(none, items).count() == 0
    assert decontaminate.contaminated(docs, items.limit(0)).count() == 0
    assert decontaminate.keep_uncontaminated(docs, items).count() == docs.count()


def test_exact_duplicates_even_with_colliding_digests(spark, docs, texts, none, tmp_path):
    docs.write.parquet(str(tmp_path / "docs"))
    groups = defaultdict(list)
    for i, text in texts.items():
        groups[lowered(text or "")].append(i)
    expected = {i: (max(g), len(g), i == max(g), digest(t)) for t, g in groups.items() for i in g}
    for digits in (64, 1):
        assert rows_by_id(exact.exact_duplicates(spark, str(tmp_path / "docs"), digits=digits)) == expected
    none.write.parquet(str(tmp_path / "none"))
    assert exact.exact_duplicates(spark, str(tmp_path / "none")).count() == 0


def test_exact_state_grows_with_new_files(spark, tmp_path):
    folder, state = str(tmp_path / "docs"), str(tmp_path / "state")
    for part in ([(1, "Same"), (2, "other")], [(3, "same"), (4, None)]):
        spark.createDataFrame(part, "doc_id long, text string").coalesce(1).write.mode("append").parquet(folder)
        found = rows_by_id(exact.exact_duplicates(spark, folder, state))
    assert {i: r[:2] for i, r in found.items()} == {1: (3, 2), 2: (2, 1), 3: (3, 2), 4: (4, 1)}


def test_chat_layouts_and_round_trip(spark):
    """Turns made up for the test, with control strings in them."""
    odd = ["</turn>\n", "<\\/turn>\n", "\\", "\\\\</turn>\n<turn user>\n", "", None, "a</turn", "é\n"]
    rows = [(1, k, role, t) for k, (role, t) in enumerate(zip(["user", "assistant", "a b>\n", None] * 2, odd))] + [(None, 0, "user", "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    back = chat.format_conversations(table).select("conv_id", chat.read_turns(F.col("formatted")).alias("turns"))
    found = {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in back.collect()}
    assert found == {1: [(role or "", t or "") for _, _, role, t in rows[:-1]], None: [("user", "x")]}
    report = chat.conversation_report(table).where("conv_id = 1").first()
    assert report["loss_sha256"] == digest("".join(t or "" for _, _, role, t in rows if role == "assistant"))
    assert chat.conversation_report(table.limit(0)).count() == 0

    records = [
        '{"messages": [{"role": "user", "content": "q"}, {"role": "assistant", "content": "a"}]}',
        '{"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}]}',
        '{"response": "a", "prompt": "q"}',
        '{"instruction": "q", "input": "", "output": "a"}',
        '{"unknown": 1}',
        "no json",
        None,
    ]
    turns = [r["turns"] for r in chat.turns_of_json(spark.createDataFrame([(r,) for r in records], "record string").coalesce(1)).collect()]
    assert turns[:4] == [[("user", "q"), ("assistant", "a")]] * 4 and turns[4:] == [None] * 3
    with pytest.raises(ValueError, match="unknown layout"):
        chat.turns_of_table(spark.createDataFrame([(1, "x")], "conv_id long, other string"))


def test_chat_layouts_with_more_fields(spark):
    """Records made up for the test."""
    listed = '"messages": [{"role": "user", "content": "q", "name": "n"}, {"role": "assistant", "content": "a"}]'
    records = [
        f'{{"id": 7, {listed}}}',
        f'{{"prompt": "q", {listed}}}',
        '{"id": 7, "conversations": [{"from": "human", "value": "q", "weight": 1}, {"from": "gpt", "value": "a"}]}',
        '{"prompt": "q", "response": "a", "source": "s", "messages": []}',
        '{"id": 7, "other": "x"}',
    ]
    turns = [r["turns"] for r in chat.turns_of_json(spark.createDataFrame([(r,) for r in records], "record string").coalesce(1)).collect()]
    assert turns == [[("user", "q"), ("assistant", "a")]] * 4 + [None]
    table = spark.createDataFrame([(1, "q", "a", "s")], "conv_id long, prompt string, response string, `meta.source` string")
    assert chat.turns_of_table(table).first()["turns"] == [("user", "q"), ("assistant", "a")]


@pytest.fixture(scope="module")
def encoded(texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokens.tokenizer_path())
    return {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in texts.items()}


def test_pieces_match_the_tokenizer(encoded):
    encoder = tokens.PieceEncoder(tokens.tokenizer_path())
    from tokenizers import Tokenizer

    odd = ["a\tB  c\r\nd\x1ce", "it's don't 'S <|endoftext|>x", "ÀÉ ß Œ ǅ İ ﬁ ñ.", "é ́", "日本 한국", "ÜBER!!, x.y 3.14", ""]
    plain = Tokenizer.from_file(tokens.tokenizer_path())
    assert [a.tolist() for a in encoder.encode(odd)] == [plain.encode(t, add_special_tokens=False).ids for t in odd]


def test_packing_places_every_id_once(docs, encoded, none):
    packed = packing.pack_documents(docs, 64, with_ids=True).cache()
    rows = packed.collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        ids = encoded[r["doc_id"]][r["start"] : r["start"] + r["length"]]
        assert r["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes()) and r["doc_tokens"] == len(encoded[r["doc_id"]])
        by_doc[r["doc_id"]].append((r["start"], r["length"]))
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"], ids))
    for i, ids in encoded.items():
        assert [s for s, _ in sorted(by_doc[i])] == list(range(0, len(ids), 64)) and sum(n for _, n in by_doc[i]) == len(ids)
    whole = {r["sequence_id"]: np.frombuffer(r["ids"], "<u2").tolist() for r in packing.assemble(packed).collect()}
    for sequence, parts in by_sequence.items():
        assert sum((ids for _, _, ids in sorted(parts)), []) == whole[sequence] and len(whole[sequence]) <= 64
    assert len(whole) <= 1.1 * sum(map(len, encoded.values())) / 64 + 1
    placed = packing.placement(packed.withColumn("ids_crc32", F.lit(0)))
    assert placed.columns == [c for c in packed.columns if c != "ids"]
    assert {(r["doc_id"], r["start"], r["ids_crc32"]) for r in placed.collect()} == {(r["doc_id"], r["start"], r["ids_crc32"]) for r in rows}
    assert packing.pack_documents(none, 64).count() == packing.placement(packing.pack_documents(none, 64)).count() == 0


def test_tournament_tree_is_first_fit():
    sizes = np.random.default_rng(4).integers(1, 101, 300)
    bins, offsets = packing.first_fit_decreasing(sizes, 100)
    room: list[int] = []
    for i in np.argsort(-sizes, kind="stable"):
        fits = next((b for b, left in enumerate(room) if left >= sizes[i]), len(room))
        if fits == len(room):
            room.append(100)
        assert (bins[i], offsets[i]) == (fits, 100 - room[fits])
        room[fits] -= int(sizes[i])


@pytest.mark.parametrize("total", [1, 2, 3, 5, 1000, 4097])
def test_permutation_uses_every_slot(total):
    slots = order.permute(np.arange(total), total, 11)
    assert sorted(slots.tolist()) == list(range(total))
    assert total < 1000 or (slots != order.permute(np.arange(total), total, 12)).any()


def test_training_order_reads_on_from_any_slot(spark, docs, none, encoded, tmp_path):
    path = str(tmp_path / "order")
    written = order.write_in_order(tokens.token_pieces(docs, 32), path, 64, 5, rows_per_shard=50).collect()
    assert sorted(r["slot"] for r in written) == list(range(len(written))) and all(r["shard"] == r["slot"] // 50 for r in written)
    for r in written:
        ids = encoded[r["doc_id"]][r["start"] : r["start"] + r["length"]]
        assert np.frombuffer(r["ids"], "<u2").tolist() == ids + [0] * (32 - len(ids))
    assert [r["slot"] for r in order.read_from(spark, path, 47, 9, 50).collect()] == list(range(47, 56))
    assert all(len([f for f in os.listdir(f"{path}/{d}") if f.endswith(".parquet")]) == 1 for d in os.listdir(path) if d.startswith("shard="))
    assert order.write_in_order(tokens.token_pieces(none, 32), str(tmp_path / "none"), 64).count() == 0


def test_training_order_keeps_wide_ids_whole(spark, tmp_path, monkeypatch):
    from tokenizers import Tokenizer, models, pre_tokenizers

    tokenizer = Tokenizer(models.WordLevel({f"w{i}": i for i in range(70_000)}, unk_token="w0"))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.save(str(tmp_path / "word_bpe_49k.json"))
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))
    ids = list(range(67_000, 69_047))
    table = spark.createDataFrame([(1, " ".join(f"w{i}" for i in ids))], "doc_id long, text string")
    table.write.parquet(str(tmp_path / "documents.parquet"))
    assert np.frombuffer(jobs.training_order(spark, str(tmp_path)).first()["ids"], "<u4").tolist() == [*ids, tokens.END_OF_TEXT]
    with pytest.raises(Exception, match="exceed the stride"):
        order.write_in_order(tokens.token_pieces(table, 2048), str(tmp_path / "order"), 2 * 2048)


def test_personal_data_by_kind(spark, docs, none):
    """Identifiers made up for the test; the card and account numbers only have right check digits."""
    text = "mail a.b@x.org, host 10.0.0.255, card 4111 1111 1111 1111, call +1 (202) 555-0143; IBAN GB82 WEST 1234 5698 7654 32. SSN 123-45-6789"
    found = {s.kind: text[s.start : s.end] for s in personal.find_personal_data(text)}
    assert found == {
        "email": "a.b@x.org", "ip": "10.0.0.255", "card": "4111 1111 1111 1111", "phone": "+1 (202) 555-0143",
        "iban": "GB82 WEST 1234 5698 7654 32", "ssn": "123-45-6789",
    }
    clean = "part 123-45-6789, version 1.2.3.999, 4111 1111 1111 1112, GB83 WEST 1234 5698 7654 32, @x.y, a@b"
    assert personal.find_personal_data(clean) == []
    rows = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    redacted = {r["doc_id"]: r["redacted"] for r in personal.personal_data(rows).collect()}
    assert redacted[1].startswith("mail <email>, host <ip>, card <card>, call <phone>") and redacted[2] == redacted[3] == ""
    assert personal.personal_data_report(none).count() == 0 and personal.personal_data_report(docs).count() == docs.count() - 1
    assert personal.find_personal_data("a" * 200_000 + "@" + "1" * 200_000) == []
