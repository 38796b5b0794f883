"""Finding secrets in text, by known shapes and by token efficiency.

Passwords after a keyword, cloud access keys and long hexadecimal strings have
shapes of their own. Other keys are random strings, which a subword vocabulary
learned from ordinary text can only spell in many short pieces: strings with
few characters per token are reported too, unless they are digests or
identifiers, which are random but not secret.
"""

from __future__ import annotations

import base64
import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.llm.tables import map_batches, read_table
from churnlab.llm.words import byte_class, utf8

KINDS = ["assign", "access", "hex", "random"]
SHORTEST_RUN = 20
CHARS_PER_TOKEN = 2.0
WORD_CHARS_PER_TOKEN = 3.0
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_KEYWORDS = (b"passw", b"secret", b"token", b"apikey", b"api_key")
_RUN = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
#: Not secret, though hard to spell: hexadecimal digests of the usual lengths, UUIDs, plain numbers, and alphabets.
_KNOWN = re.compile(r"(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}"
                    r"|[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9+=/_-]+|(?:abcdefghijklmnopqrstuvwxyz)+(?:0123456789)?(?:\+/)?=?)", re.I)
#: What a run is made of: identifiers, which are kept whole, separators, and what stands between them.
_PART = re.compile(r"[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|[/=_-]+|[^/=_-]+", re.I)
_RUN_BYTES = byte_class((43, 43), (45, 45), (47, 57), (61, 61), (65, 90), (95, 95), (97, 122))
#: How text is cut before the vocabulary applies.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_ENCODINGS: dict = {}


def encoding(ranks_file: str):
    """The byte-pair encoding of a file of token ranks, one per process."""
    if ranks_file not in _ENCODINGS:
        import tiktoken

        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        _ENCODINGS[ranks_file] = tiktoken.Encoding("ranks", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
    return _ENCODINGS[ranks_file]


def is_random(string: str, coder) -> bool:
    """Whether a string has few characters a token.

    Short words joined by separators do, too, so a string with separators must
    mix digits, small and capital letters.
    """
    kinds = any(map(str.isdigit, string)) + any(map(str.islower, string)) + any(map(str.isupper, string))
    return (kinds > 1 or string.isalpha()) and not _KNOWN.fullmatch(string) and len(string) <= CHARS_PER_TOKEN * len(coder.encode_ordinary(string))


def random_spans(run: str, coder) -> list[tuple[int, int]]:
    """Where a run of key characters is random: all of it, or stretches of its parts.

    Ordinary words joined to a key, as in a path, raise the characters per
    token of the whole. A key may hold separators itself, so neighbouring parts
    that are not clearly words are judged together, and then without those that
    may be words.
    """
    if len(run) < SHORTEST_RUN:
        return []
    if is_random(run, coder):
        return [(0, len(run))]
    parts = [(*m.span(), len(m[0]) / len(coder.encode_ordinary(m[0])), len(m[0]) >= SHORTEST_RUN and _KNOWN.fullmatch(m[0]))
             for m in _PART.finditer(run)]
    found: list[tuple[int, int]] = []
    for limit in (WORD_CHARS_PER_TOKEN, CHARS_PER_TOKEN):
        start = 0
        for a, b, chars, public in [*parts, (len(run), len(run), 0.0, True)]:
            if public or chars > limit:
                part = run[start:a]
                if len(part) >= SHORTEST_RUN and is_random(part, coder) and not any(x < a and start < y for x, y in found):
                    found.append((a - len(part.lstrip("/=_-")), a))
                start = b
    return found


def secret_spans(text: str, coder) -> list[tuple[int, int, int]]:
    """Start, kind and end of each secret in code points, in order of start.

    Shapes are matched from the left without overlap within a kind. A random
    string is added only where no shape matched, beside a shape too.
    """
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    shaped = sorted(found)
    for m in _RUN.finditer(text):
        at = m.start()
        for a, b in [*((a, b) for a, _, b in shaped if a < m.end() and at < b), (m.end(), m.end())]:
            found += [(at + x, 3, at + y) for x, y in random_spans(text[at:max(at, a)], coder)]
            at = max(at, b)
    return sorted(found)


def _spans(column: pa.Array, coder) -> list[list[tuple[int, int, int]]]:
    """Secrets of each text; most texts are passed over without a regex.

    Only texts with a keyword or a run of at least 20 key characters can
    hold any.
    """
    data, offsets = utf8(column)
    # A gap between texts keeps runs from going on in the next one.
    run = np.concatenate([[False], np.insert(_RUN_BYTES[data], offsets[1:-1], False), [False]])
    edges = np.flatnonzero(run[1:] != run[:-1])
    long_run = edges[::2][edges[1::2] - edges[::2] >= SHORTEST_RUN]
    maybe = set((np.searchsorted(offsets[:-1] + np.arange(len(column)), long_run, "right") - 1).tolist())
    found = []
    for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
        raw = data[a:b].tobytes()
        if i in maybe or any(k in low for low in (raw.lower(),) for k in _KEYWORDS):
            found.append(secret_spans(raw.decode(), coder))
        else:
            found.append([])
    return found


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def find_secrets(docs: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All secrets in every whole text.

    Returns per input row ``id_col`` and ``secrets``, an array of ``kind``
    (assign, access, hex or random), ``start`` and ``end`` (exclusive) in code
    points, ordered by start and then kind. Null and empty texts have none.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def prepare():
        coder = encoding(ranks_file)

        def scan(batch):
            found = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in x] for x in _spans(batch.column(1), coder)]
            return pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(span))], ["id", "secrets"])

        return scan

    schema = f"id {rows.schema['id'].dataType.simpleString()}, secrets array<struct<kind: string, start: long, end: long>>"
    return map_batches(rows, schema, prepare).withColumnRenamed("id", id_col)


def redact_secrets(docs: DataFrame, ranks_file: str, text_col: str = "text", mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in its text replaced by ``mark``.

    Overlapping secrets become one mark; texts without secrets stay as they are.
    """
    at = docs.columns.index(text_col)

    def prepare():
        coder = encoding(ranks_file)

        def redact(batch):
            texts, found = batch.column(at), _spans(batch.column(at), coder)
            if not any(found):
                return batch
            out = texts.to_pylist()
            for i, spans in enumerate(found):
                if spans:
                    kept, done = [], 0
                    for a, _, b in spans:
                        if a >= done:
                            kept += [out[i][done:a], mark]
                        done = max(done, b)
                    out[i] = "".join([*kept, out[i][done:]])
            columns = batch.columns
            columns[at] = pa.array(out, texts.type)
            return pa.RecordBatch.from_arrays(columns, schema=batch.schema)

        return redact

    return map_batches(docs, docs.schema, prepare)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, their places, and a digest."""
    found = find_secrets(read_table(spark, data_dir, "documents"), default_ranks())

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    shaped = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(listed(shaped).cast("binary"), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
