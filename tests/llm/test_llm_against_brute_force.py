"""Corpus operators against plain Python, on small rows that the tests make up."""

from __future__ import annotations

import hashlib
import io
import os
import random
import re
import string
import zlib

import numpy as np
import pyarrow as pa
import pytest

from churnlab.llm import decontamination, near_duplicates, packing, secrets, token_counts, vector_search, warc
from churnlab.llm.components import connected_components

ODD_TEXTS = [None, "", " \n\t ", "one", "ONE", "a b c d", "%%% ### !!!", "Straße İstanbul ſecret K", "x" * 3000, "it's don't  two  spaces"]


def documents(spark, texts, extra="x int"):
    """Rows with an unused column whose name some results use."""
    return spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, id int")


def prose(seed, words=60, vocabulary=400):
    pick = random.Random(seed)
    return " ".join(f"w{pick.randrange(vocabulary)}" for _ in range(words))


def fold(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def test_near_duplicates_link_all_similar_texts(spark):
    pick, texts = random.Random(1), list(ODD_TEXTS)
    for seed in range(12):
        words = prose(seed, 90).split()
        for edits in range(10):
            copy = list(words)
            for _ in range(edits % 4):
                copy[pick.randrange(90)] = f"new{pick.random()}"
            texts += [" ".join(copy)] * (1 + edits % 2)
    sets = []
    for text in texts:
        words = re.findall("[^\x20\x09-\x0D]+", fold(text))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a | b and 100 * len(a & b) >= 85 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates.near_duplicate_groups(documents(spark, texts)).collect()}
    assert got == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


def test_bands_find_pairs_at_any_threshold():
    assert near_duplicates.band_shape(85) == (20, 6)
    for percent in range(8, 101):
        bands, rows = near_duplicates.band_shape(percent)
        assert bands * rows <= near_duplicates.HASHES and (1 - (percent / 100) ** rows) ** bands <= 1e-4


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, 101), (5, 5)], "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert got == {**{i: 1 for i in range(1, 61)}, 100: 100, 101: 100}


@pytest.mark.parametrize("block_chars", [decontamination.BLOCK_CHARS, 150])
def test_benchmark_words_are_those_of_occurring_windows(spark, monkeypatch, block_chars):
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", block_chars)
    items = [(1, prose(1, 30)), (2, prose(2, 13)), (3, "ONLY four short words"), (4, None), (5, "!!"), (2, prose(2, 13)), (6, prose(1, 30)), (None, prose(7, 20)), (7, prose(8, 20)), (None, prose(8, 20))]
    cut = prose(1, 30).split()
    texts = [*ODD_TEXTS, prose(1, 30).upper(), " ".join(cut[5:17]), " ".join(cut[5:18]), " ".join(["the", *cut[3:20], "end"]) + " only, four! short words",
             (prose(2, 13) + " ") * 3, prose(9, 200) + " " + prose(2, 13), prose(7, 20) + " more words", "and " + prose(8, 20)]
    windows = {}
    for item, text in items:
        words = re.findall(r"[0-9a-z\x80-\U0010ffff]+", fold(text))
        for k in range(max(1, len(words) - 12) if words else 0):
            windows.setdefault(tuple(words[k:k + 13]), set()).add(str(item))
    want = {}
    for i, text in enumerate(texts):
        words, hit, found = re.findall(r"[0-9a-z\x80-\U0010ffff]+", fold(text)), set(), set()
        for window, owners in windows.items():
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k:k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    found |= owners - {"None"}
        want[i] = (len(words), sorted(hit), sorted(found))
    rows = decontamination.find_benchmark_text(documents(spark, texts), spark.createDataFrame(items, "item_id long, text string")).collect()
    got = {r["doc_id"]: (r["n_words"], [w for s in r["spans"] for w in range(s["first"], s["last"])], r["items"]) for r in rows}
    assert got == want
    assert len(rows) == len(texts) and all(r["n_hit"] == len(want[r["doc_id"]][1]) for r in rows)
    docs = documents(spark, texts)
    kept = decontamination.drop_contaminated(docs.union(docs), spark.createDataFrame(items, "item_id long, text string")).collect()
    clean = [i for i, (n, hit, _) in want.items() if not hit or 20 * len(hit) < n]
    assert sorted(r["doc_id"] for r in kept) == sorted(clean * 2)


def test_packed_pieces_hold_each_token_once(spark):
    from tokenizers import Tokenizer

    texts = [*ODD_TEXTS, prose(3, 3000), "<|endoftext|> and <|ENDOFTEXT|>", "tab\tand\x1cother\x85breaks", "é É Σας ΟΔΟΣ 'll"]
    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    rows = packing.pack_documents(documents(spark, texts), packing.default_tokenizer(), context=256).collect()
    assert len({r["sequence_id"] for r in rows}) == len(rows)
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["start"])
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert np.frombuffer(b"".join(r["ids"] for r in own), "<u4").tolist() == want
        assert [r["start"] for r in own] == [sum(r["length"] for r in own[:k]) for k in range(len(own))]
        assert all(r["length"] & (r["length"] - 1) == 0 and r["length"] <= 256 and r["doc_tokens"] == len(want) for r in own)


def test_token_counts_equal_the_unigram_tokenizer(spark):
    from tokenizers import Tokenizer, models

    pieces = token_counts.piece_scores(token_counts.default_pieces())
    low = min(pieces.values())
    vocabulary = [("<unk>", low), *((f"<0x{b:02X}>", low) for b in range(256)), *pieces.items()]
    tokenizer = Tokenizer(models.Unigram(vocabulary, 0, byte_fallback=True))
    texts = [*ODD_TEXTS, prose(4, 500), "漢字 and 🎉 emoji\n\nlines  end ", "aaaaaaaaaaaaaaaaaaaaaaaaaaaa"]
    got = {r["doc_id"]: r["n_tokens"] for r in token_counts.count_tokens(documents(spark, texts), token_counts.default_pieces()).collect()}
    assert got == {i: len(tokenizer.encode("▁" + t.replace(" ", "▁")).ids) if t else 0 for i, t in enumerate(texts)}


def test_secrets_are_found_and_hidden(spark):
    # All credentials are made up for this test.
    key = "AKIA" + "Q7" * 9
    texts = [*ODD_TEXTS, 'é Password = "hunter22" and token: abc', f"key {key}, digest {'0f' * 16}", "id 123e4567-e89b-12d3-a456-426614174000",
             "blob xK9vQ2mZr7TbW4nLp0YsHd8Gf3Jc"]
    found = {r["doc_id"]: [(s["kind"], texts[r["doc_id"]][s["start"]:s["end"]]) for s in r["secrets"]]
             for r in secrets.find_secrets(documents(spark, texts), secrets.default_ranks()).collect()}
    n = len(ODD_TEXTS)
    assert all(not found[i] for i in range(n)) and not found[n + 2]
    assert found[n] == [("assign", 'Password = "hunter22')]
    assert found[n + 1] == [("access", key), ("hex", "0f" * 16)]
    assert found[n + 3] == [("random", "xK9vQ2mZr7TbW4nLp0YsHd8Gf3Jc")]
    hidden = {r["doc_id"]: r["text"] for r in secrets.redact_secrets(documents(spark, texts), secrets.default_ranks()).collect()}
    assert [hidden[i] for i in range(n)] == ODD_TEXTS
    assert hidden[n + 1] == "key [secret], digest [secret]"


def test_secrets_at_the_start_of_a_text_do_not_depend_on_its_neighbours():
    # All credentials are made up for this test.
    keys = ["AKIA" + "Q7" * 9, "0f" * 16, "xK9vQ2mZr7TbW4nLp0YsHd8Gf3Jc"]
    texts = ["ends in a letter", keys[0], "", None, keys[1], keys[2] + " and more", "é", keys[1]]
    found = secrets._spans(pa.array(texts), secrets.encoding(secrets.default_ranks()))
    assert found == [[], [(0, 1, 22)], [], [], [(0, 2, 32)], [(0, 3, 28)], [], [(0, 2, 32)]]


def test_words_joined_to_a_key_do_not_hide_it():
    # All credentials are made up for this test.
    coder, pick = secrets.encoding(secrets.default_ranks()), random.Random(5)
    for symbols in (string.ascii_letters + string.digits, string.ascii_letters + string.digits + "_-"):
        for before in ("/api/v1/customers/payments/notifications/", "session_identifier=", "AKIA" + "Q7" * 9 + "/"):
            for _ in range(200):
                key = "x" + "".join(pick.choices(symbols, k=22)) + "7"
                text = f"see {before}{key}/customers now"
                spans = [(a, b) for a, kind, b in secrets.secret_spans(text, coder) if kind == 3]
                assert any(a <= text.index(key) and b >= text.index(key) + len(key) for a, b in spans), text
    for public in ("123e4567-e89b-12d3-a456-426614174000", "D41D8CD98F00B204E9800998ECF8427E", "2024-01-15-10-30-00-000"):
        assert not secrets.secret_spans(f"/customers/payments/notifications/documents/identifier={public}/customers/payments", coder)


def test_random_letters_are_found_and_words_are_not():
    # All credentials are made up for this test.
    coder, pick = secrets.encoding(secrets.default_ranks()), random.Random(6)
    for symbols in (string.ascii_lowercase, string.ascii_uppercase, string.ascii_letters):
        keys = ["".join(pick.choices(symbols, k=32)) for _ in range(1000)]
        assert sum(not secrets.secret_spans(f"key {key}.", coder) for key in keys) <= 50
    for word in ("electroencephalographically", "rechtsschutzversicherungsgesellschaften", "is-it-ok-to-do-so-or-no-to-us", string.ascii_lowercase,
                 string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"):
        assert not secrets.secret_spans(f"see {word} here", coder), word


def test_archives_round_trip(spark, tmp_path):
    big = "<p>é</p>" * 300
    pages = [(1, "http://a b", big), (2, "u", big), (3, None, None), (4, "u", ""), (5, "u", "short"), (6, "u", "short"), (7, "u", big), (7, "u", big)]
    paths = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path))
    rows = warc.read_archives(spark, paths).collect()
    got = sorted((r["page_id"], r["record_type"], r["payload_bytes"], r["payload_digest"], r["refers_to"] or 0) for r in rows)
    want = [(i, "revisit" if i < 3 else "response", len((h or "").encode()), hashlib.sha1((h or "").encode()).hexdigest(), 7 if i < 3 else 0) for i, _, h in pages]
    assert got == sorted(want)
    assert {bytes(r["payload"]) for r in rows if r["page_id"] == 7} == {big.encode()}


def test_a_damaged_archive_is_reported():
    record = warc.record_bytes(1, "u", b"payload", hashlib.sha1(b"payload").hexdigest(), None, "2025-01-01T00:00:00Z")
    assert [p for _, _, p in warc.read_records(io.BytesIO(record * 3))] == [b"payload"] * 3
    changed = zlib.compress(zlib.decompress(record, 31).replace(b"payload\r", b"paYload\r"), wbits=31)
    for broken in (changed, record[:-9]):
        with pytest.raises(ValueError):
            list(warc.read_records(io.BytesIO(record + broken)))


def test_search_returns_the_best_rows_in_order(spark):
    pick = np.random.default_rng(3)
    rows = [(i, pick.integers(-3, 4, 6).astype(float).tolist()) for i in range(300)]
    rows += [(300, None), (301, [None, 1.0]), (302, [float("nan")]), (303, [float("inf")]), (304, []), (305, [2.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = vector_search.top_matches(vectors.filter("vec_id % 100 = 0"), vectors, k=10).collect()
    table = {i: np.array(v + [0.0] * (6 - len(v))) * 1024 for i, v in rows if i < 300 or i > 303}
    for q in (0, 100, 200):
        best = sorted((-int(table[q] @ v), i) for i, v in table.items() if i != q)[:10]
        assert [(r["rank"], r["vec_id"], r["score"]) for r in sorted(got, key=lambda r: r["rank"]) if r["query_id"] == q] == \
            [(k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert {r["query_id"] for r in got} == {0, 100, 200}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates.near_duplicate_groups(none).count() == 0
    assert packing.pack_documents(none, packing.default_tokenizer()).count() == 0
    assert decontamination.find_benchmark_text(none, none.toDF("item_id", "text")).count() == 0
    assert secrets.find_secrets(none, secrets.default_ranks()).count() == 0
    assert token_counts.count_tokens(none, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vector_search.top_matches(vectors, vectors).count() == 0
