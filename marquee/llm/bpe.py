"""Byte-level BPE tokens of texts, and back.

Bytes are mapped to Latin-1 characters, so that an Aho-Corasick trie over
the vocabulary finds the longest token at any byte. Encoding goes from
longest match to longest match and steps back where two neighbours would not
stand side by side in the merged text. Whether they do depends on the two
tokens alone and is remembered. Every position is given up at most once, so
the time is linear in the text, and the result equals merging by rank.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import ship_package

#: Splits texts before encoding; belongs to the rank files of this vocabulary family.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Entries that a worker remembers before it starts afresh; about 150 bytes each.
REMEMBERED = 500_000

_SPACE_RUN = re.compile(r"\s ").search
_BEFORE_SPACE = re.compile(r"(?<=\S)(?= )")


class _Memo(dict):
    """A dict that computes what it lacks, and empties itself when full."""

    def __init__(self, compute):
        self.compute = compute

    def __missing__(self, key):
        value = self.compute(key)
        if len(self) >= REMEMBERED:
            self.clear()
        self[key] = value
        return value


class Tokenizer:
    """Encodes by the ranks in the lines ``base64-token rank`` of a rank file."""

    def __init__(self, rank_lines: bytes, pattern: str = SPLIT_PATTERN):
        pairs = (line.split() for line in rank_lines.splitlines() if line)
        self.ranks = {base64.b64decode(token).decode("latin-1"): int(rank) for token, rank in pairs}
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token.encode("latin-1")
        self.longest = max(map(len, self.ranks))
        self.trie = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token, rank in self.ranks.items():
            self.trie.add_word(token, rank)
        self.split = regex.compile(pattern).findall
        self.shorter = _Memo(lambda token: self._shorter(token[:-1]))
        self.fits = _Memo(lambda pair: self.merged(pair[0] + pair[1]) == [pair[0], pair[1]])
        self.pieces = _Memo(self._pack_piece)
        self.packed = _Memo(self._pack)

    def merged(self, piece: str) -> list[str]:
        """Merge neighbours of lowest rank until none can merge (reference method)."""
        rank, never = self.ranks.get, 1 << 60
        parts = list(piece)
        order = [rank(a + b, never) for a, b in zip(parts, parts[1:])]
        while order and (lowest := min(order)) < never:
            at = order.index(lowest)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del order[at]
            if at:
                order[at - 1] = rank(parts[at - 1] + parts[at], never)
            if at < len(order):
                order[at] = rank(parts[at] + parts[at + 1], never)
        return parts

    def _shorter(self, token: str) -> str:
        """The longest token that begins ``token`` and is not longer than it."""
        while token and token not in self.ranks:
            token = token[:-1]
        return token

    def encode_piece(self, piece: str) -> list[str]:
        """The tokens of one match of the split pattern, bytes as Latin-1."""
        if piece in self.ranks:
            return [piece]
        longest, known, reach, shorter, fits = self.longest, self.ranks, self.trie.longest_prefix, self.shorter, self.fits
        found: list[str] = []
        dead = set()
        at, end, last = 0, len(piece), ""
        token = None
        while at < end:
            if token is None:
                token = piece[at:at + longest]
                token = token[:reach(token)]
                if token not in known:
                    token = shorter[token]
            while token and (last and not fits[last, token] or at + len(token) in dead):
                token = shorter[token]
            if token:
                found.append(token)
                at += len(token)
                last, token = token, None
            elif found:
                dead.add(at)
                found.pop()
                at -= len(last)
                token = shorter[last]
                last = found[-1] if found else ""
            else:
                raise ValueError("the vocabulary lacks single bytes")
        return found

    def _pack_piece(self, piece: str) -> bytes:
        ranks = self.ranks
        return array("i", [ranks[token] for token in self.encode_piece(piece.encode("utf-8").decode("latin-1"))]).tobytes()

    def _pack(self, part: str) -> bytes:
        pieces = self.split(part)
        if len(part) < 64:
            return b"".join([self.pieces[piece] for piece in pieces])
        return b"".join([self._pack_piece(piece) for piece in pieces])

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text; texts in special-token form count as plain text.

        No match of the split pattern goes on from a visible character to a
        space, so a text is cut there and each part encoded once.
        """
        if _SPACE_RUN(text):
            parts = _BEFORE_SPACE.split(text)
        else:
            first, *rest = text.split(" ")
            parts = [first, *[" " + part for part in rest]]
        packed, pack = self.packed, self._pack
        return np.frombuffer(b"".join([packed[p] if len(p) < 64 else pack(p) for p in parts]), np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


_loaded: dict[int, Tokenizer] = {}


def _tokenizer(rank_lines: bytes, pattern: str) -> Tokenizer:
    """One tokenizer per worker process, kept from task to task."""
    key = hash((rank_lines, pattern))
    if key not in _loaded:
        _loaded[key] = Tokenizer(rank_lines, pattern)
    return _loaded[key]


def encode_documents(docs: DataFrame, rank_file: str | None = None, *, doc_id: str = "doc_id", text: str = "text",
                     pattern: str = SPLIT_PATTERN, keep: tuple[str, ...] = ()) -> DataFrame:
    """Encode every text, and decode the ids again.

    ``rank_file`` defaults to byte_bpe_50k.tiktoken in the folder that
    TOKENIZER_DIR names; it is read here and sent to the workers. Returns one
    row per row of ``docs``: doc_id, ids (array of int) and decoded (the bytes
    that the ids stand for), and the columns named in ``keep``. Null texts
    count as empty and have no ids.
    """
    ship_package(docs.sparkSession)
    with open(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(shared.value, pattern)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                ids = [tokenizer.encode(t) if t else np.zeros(0, np.int32) for t in part["text"].to_pylist()]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                yield pa.record_batch({
                    "doc_id": part["doc_id"], "ids": pa.ListArray.from_arrays(ends, np.concatenate(ids)),
                    "decoded": pa.array(map(tokenizer.decode, ids), pa.binary()), **{c: part[c] for c in keep}})

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), *keep)
    kept = "".join(f", `{c}` {rows.schema[c].dataType.simpleString()}" for c in keep)
    return rows.mapInArrow(encoded, f"doc_id {rows.schema[0].dataType.simpleString()}, ids array<int>, decoded binary{kept}")


def token_digests(encoded: DataFrame) -> DataFrame:
    """Per document the number of tokens, and digests of its ids and bytes."""
    listed = F.array_join(F.col("ids").cast("array<string>"), " ")
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(listed, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
