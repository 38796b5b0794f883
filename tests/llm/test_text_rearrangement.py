"""Fill-in-the-middle texts, token alignment and repeated passages against plain Python."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from churnlab.llm import infilling, repeated_passages, token_alignment

ODD_TEXTS = [None, "", " \n\t ", "one", "a b  c\n d\te \x1c f", "%%% <P> ###", "Straße İstanbul 漢字 🎉 é", "x" * 3000, "",
             "<|endoftext|> </s> <s> text", "▁ is lost", "same text here", "same text here", "  two  spaces  "]


def documents(spark, texts):
    """Rows with columns whose names the operators use themselves."""
    rows = [(i, t, 1, "row") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, id int, row string")


def write_documents(spark, path, texts):
    documents(spark, texts).write.parquet(f"{path}/documents.parquet")
    return str(path)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def prose(seed, words):
    pick = random.Random(seed)
    return " ".join(pick.choice(["the", "Größe", "of", "tokens,", "été.\n", "12", f"w{pick.randrange(60)}"]) for _ in range(words))


def test_texts_are_cut_where_the_hash_says(spark, tmp_path):
    texts = [*ODD_TEXTS, *(prose(s, 40 * (s % 9)) for s in range(150))]
    got = {r["doc_id"]: r.asDict() for r in infilling.infilled_documents(spark, write_documents(spark, tmp_path, texts)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        text = text or ""
        digest, n = hashlib.sha256(f"1:{i}".encode()).hexdigest(), len(text)
        h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
        a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
        form, output = "psm", f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"
        if h[3] % 100 < 20:
            form, output = "spm", f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
        if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
            form, output, a, b = "plain", text, None, None
        assert got[i] == {"doc_id": i, "n": n, "form": form, "prefix_chars": a, "middle_chars": None if a is None else b - a,
                          "output_sha256": sha(output), "restored_sha256": sha(text)}
    assert {r["form"] for r in got.values()} == {"plain", "psm", "spm"}


@pytest.mark.parametrize("unit, start", [("words", r"(?:(?<![^\W_])[^\W_]|^)"), ("lines", "^")])
def test_other_units_are_never_split(spark, unit, start):
    texts = [prose(s, 60).replace("_", "") for s in range(40)]
    docs = documents(spark, texts)
    rows = infilling.infill_documents(docs, unit=unit, plain_percent=0)
    rows = rows.withColumn("back", infilling.restored_text(rows["output"], rows["form"])).collect()
    for r in rows:
        text = texts[r["doc_id"]]
        starts = [m.start() for m in re.finditer(start, text, re.M) if m.start() < len(text)]
        assert r["back"] == text and r["n"] == len(starts)
        prefix = re.search("<P>(.*?)(?=<[SM]>)", r["output"], re.S)[1]
        assert len(prefix) == [*starts, len(text)][r["prefix_units"]] if r["prefix_units"] else not prefix


def test_ranks_count_symbols():
    symbols = np.random.default_rng(1).integers(0, 4, 1000).astype(np.uint8)
    matrix, at = infilling.WaveletMatrix(symbols, 2), np.arange(1001)
    for s in range(4):
        assert matrix.rank(s, at).tolist() == [0, *np.cumsum(symbols == s).tolist()]


def aligned(text, aligner):
    """Tokens of both kinds with their byte ranges; nothing if bytes are lost."""
    if not text:
        return [], []
    ids = aligner.first.encode(" " + text, add_special_tokens=False).ids, aligner.second.encode(text)
    sides = []
    for own, table in zip(ids, aligner.bytes):
        at, side = 0, []
        for i in own:
            side.append((i, at, at + len(table[i])))
            at += len(table[i])
        if b"".join(table[i] for i in own) != (" " + text).encode():
            return [], []
        sides.append(side)
    return sides


def test_bitmaps_hold_few_and_many_places():
    pick = np.random.default_rng(2)
    held = [np.sort(pick.choice(token_alignment.BLOCK, n, replace=False)) for n in (3, 0, 511, 512, 5000, 1)]
    owner, place = np.repeat(np.arange(6), [len(h) for h in held]), np.concatenate(held)
    for owners in ([0, 1, 2], [0, 1, 2, 3, 4, 5]):
        wanted = np.isin(owner, owners)
        got, sizes = token_alignment.places(token_alignment.compressed(owner[wanted], place[wanted], len(owners)))
        assert got.tolist() == place[wanted].tolist() and sizes.tolist() == [len(held[k]) for k in owners]


def test_slices_cover_all_texts_in_order():
    texts = ["x" * n for n in (1_500_000, 600_000, 5, 2_500_000, 1)] + [None, ""]
    assert list(token_alignment.slices(texts)) == [(0, 2), (2, 4), (4, 7)]


def test_token_links_and_their_corpus_counts(spark, tmp_path):
    texts = [*ODD_TEXTS, *(prose(s, 30 + s % 50) for s in range(200))]
    got = {r["doc_id"]: r.asDict() for r in token_alignment.aligned_documents(spark, write_documents(spark, tmp_path, texts)).collect()}
    aligner = token_alignment.token_aligner(*token_alignment.default_files())
    links, holders, groups, sizes = [], Counter(), [], []
    for text in texts:
        a, b = aligned(text, aligner)
        links.append([(i, k) for i, low, high in a for k, start, end in b if low < end and start < high])
        holders.update(set(links[-1]))
        ends = sorted({e for _, _, e in a} & {e for _, _, e in b})
        groups.append(";".join("|".join(",".join(str(i) for i, start, end in side if low <= start and end <= high) for side in (a, b))
                               for low, high in zip([0, *ends], ends)))
        sizes.append((len(a), len(b), len(ends)))
    best = defaultdict(int)
    for (a, _), n in holders.items():
        best[a] = max(best[a], n)
    for i, own in enumerate(links):
        assert got[i] == {"doc_id": i, "n_a": sizes[i][0], "n_b": sizes[i][1], "n_groups": sizes[i][2], "n_links": len(own),
                          "n_best": sum(holders[p] == best[p[0]] for p in own), "count_sum": sum(holders[p] for p in own),
                          "groups_sha256": sha(groups[i]) if own else ""}
    assert len(got) == len(texts) and not got[10]["n_a"] and got[9]["n_a"]
    table = token_alignment.align_tokens(documents(spark, texts), *token_alignment.default_files())
    counts = {(r["a"], r["b"]): (r["n_documents"], r["n_links"])
              for r in token_alignment.pair_counts(token_alignment.pair_bitmaps(table)).collect()}
    times = Counter(p for own in links for p in own)
    assert counts == {p: (n, times[p]) for p, n in holders.items()}


def test_texts_that_start_or_end_with_spaces_keep_their_tokens():
    aligner = token_alignment.token_aligner(*token_alignment.default_files())
    texts = [" start", "end ", " ", "  ", " both sides ", "line\n ", "two  ", "\u3000 wide \u3000"]
    sizes = aligner.align(texts)[0]
    want = [[len(side) for side in aligned(text, aligner)] for text in texts]
    assert sizes[:, :2].tolist() == want and min(map(min, want)) > 0


def without_repeats(texts, window=13):
    """Words, removed words and kept words of each text, ids in order."""
    first, result = {}, []
    words = [re.findall("[^\x20\x09-\x0D]+", t or "") for t in texts]
    for i, own in enumerate(words):
        for k in range(len(own) - window + 1):
            first.setdefault(tuple(own[k:k + window]), i)
    for i, own in enumerate(words):
        gone = {w for k in range(len(own) - window + 1) if first[tuple(own[k:k + window])] < i for w in range(k, k + window)}
        result.append((len(own), len(gone), " ".join(w for k, w in enumerate(own) if k not in gone)))
    return result


def test_passages_of_earlier_documents_are_removed(spark, tmp_path):
    pick = random.Random(4)
    passages = [prose(s, pick.choice([12, 13, 14, 40, 150])) for s in range(20)]
    texts = [*ODD_TEXTS, "a b " * 40, "b a " * 30, "A b " * 30, *passages[:3] * 3]
    for s in range(300):
        parts = [prose(1000 + s, pick.randrange(60)), *pick.choices(passages, k=pick.randrange(4))]
        words = " ".join(pick.sample(parts, len(parts))).split(" ")
        for _ in range(pick.randrange(4)):
            words[pick.randrange(len(words))] = f"edit{pick.randrange(3)}"
        texts.append(" ".join(words))
    rows = repeated_passages.documents_without_repeats(spark, write_documents(spark, tmp_path, texts)).collect()
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_sha256"]) for r in rows}
    want = without_repeats(texts)
    assert len(rows) == len(texts) and sum(n for _, n, _ in want) > 5000
    assert got == {i: (n, gone, sha(kept)) for i, (n, gone, kept) in enumerate(want)}


def test_rows_with_equal_or_missing_ids(spark):
    one, two = prose(1, 40), prose(2, 40)
    rows = [(1, one), (1, two), (1, one), (2, two), (None, one), (None, None), (3, f"{one} {two}")]
    got = repeated_passages.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["n_words"], r["n_removed"]) for r in got) == \
        [(0, 0, 0), (0, 40, 0), (1, 40, 0), (1, 40, 0), (1, 40, 0), (2, 40, 40), (3, 80, 80)]
    assert {r["kept"] for r in got if r["doc_id"] == 3} == {""}
    assert [s.asDict() for r in got if r["doc_id"] == 3 for s in r["spans"]] == [{"first": 0, "last": 80}]


def test_matches_are_the_longest_known_passages():
    pick = random.Random(3)
    known = [[pick.choice([b"a", b"b", b"c"]) for _ in range(pick.randrange(30))] for _ in range(12)]
    automaton = repeated_passages.SuffixAutomaton()
    passages = {tuple(own[a:b]) for own in known for b in range(len(own) + 1) for a in range(b)}
    for own in known:
        automaton.add(own)
    text = [pick.choice([b"a", b"b", b"c", b"d"]) for _ in range(300)]
    assert automaton.matches(text) == [max(n for n in range(e + 1) if not n or tuple(text[e - n:e]) in passages) for e in range(1, 301)]


def test_empty_tables(spark, tmp_path):
    path = write_documents(spark, tmp_path, [])
    assert infilling.infilled_documents(spark, path).count() == 0
    assert token_alignment.aligned_documents(spark, path).count() == 0
    assert repeated_passages.documents_without_repeats(spark, path).count() == 0
