"""Byte-level BPE encoding and decoding with a vocabulary file of ranks.

Texts travel in Arrow batches. Each match of the split pattern is encoded on its
own, so a task encodes a distinct match once and looks the others up.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import models

from chalkline.llm.common import documents, hold, slices

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# How a text is cut before merging; the pattern belongs to the vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Distinct matches that a task keeps; beyond it the table starts anew, which costs time only.
KEPT_MATCHES = 500_000
# Longer matches are encoded without being kept.
LONGEST_KEPT = 64


def byte_characters() -> list[str]:
    """One printable character for each byte: itself where it prints, else one from 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    free = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(free)) for b in range(256)]


class ByteBpe:
    """Encoder and decoder for one file of ranks (a base64 token and its rank per line)."""

    def __init__(self, ranks: dict[bytes, int]):
        self.characters = byte_characters()
        self.bytes_of = {c: b for b, c in enumerate(self.characters)}
        self.spelling = dict(enumerate(self.characters))
        vocabulary = {self._spell(t): i for t, i in ranks.items()}
        # A pair may merge whenever its join is a token; the join's rank gives the order.
        merges = [
            (self._spell(t[:k]), self._spell(t[k:]))
            for t, _ in sorted(ranks.items(), key=lambda x: x[1])
            for k in range(1, len(t))
            if t[:k] in ranks and t[k:] in ranks
        ]
        self.model = models.BPE(vocab=vocabulary, merges=merges)
        self.pattern = regex.compile(SPLIT_PATTERN)
        # Decoding goes back through the byte table.
        self.token_bytes = {i: bytes(self.bytes_of[c] for c in t) for t, i in vocabulary.items()}
        self.kept: dict[str, bytes] = {}

    @classmethod
    def from_file(cls, path: str) -> ByteBpe:
        with open(path, "rb") as f:
            return cls({base64.b64decode(t): int(i) for t, i in map(bytes.split, f)})

    def _spell(self, raw: bytes) -> str:
        return raw.decode("latin-1").translate(self.spelling)

    def _encode_match(self, match: str) -> bytes:
        found = self.model.tokenize(self._spell(match.encode()))
        return np.array([t.id for t in found], "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        kept, parts = self.kept, self.pattern.findall(text)
        for m in {*parts}.difference(kept):
            if len(kept) >= KEPT_MATCHES:
                kept.clear()
                return b"".join(self._lookup(m) for m in parts)
            if len(m) <= LONGEST_KEPT:
                kept[m] = self._encode_match(m)
        try:
            return b"".join(map(kept.__getitem__, parts))
        except KeyError:  # a match too long to keep
            return b"".join(self._lookup(m) for m in parts)

    def _lookup(self, match: str) -> bytes:
        found = self.kept.get(match)
        return self._encode_match(match) if found is None else found

    def decode(self, ids: bytes) -> bytes:
        """The text's bytes. Tokens may end inside a character, so bytes are joined before any decoding."""
        return b"".join(map(self.token_bytes.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def offsets(self, ids: bytes) -> list[tuple[int, int]]:
        """For each token the characters [start, end) that it touches.

        Tokens that share the bytes of one character all include that character.
        """
        raw = [self.token_bytes[i] for i in np.frombuffer(ids, "<u4").tolist()]
        joined = np.frombuffer(b"".join(raw), np.uint8)
        starts = np.concatenate([[0], np.cumsum((joined & 0xC0) != 0x80)])  # characters begun before each byte
        ends = np.cumsum([len(t) for t in raw], dtype=np.int64)
        begins = ends - np.array([len(t) for t in raw], np.int64)
        inside = np.append((joined & 0xC0) == 0x80, False)
        return [(int(starts[a] - inside[a]), int(starts[b])) for a, b in zip(begins, ends, strict=True)]


def _shared(name: str) -> ByteBpe:
    """The encoder of this worker process, built from the file that Spark sent along."""
    return hold(name, lambda: ByteBpe.from_file(SparkFiles.get(name)))


def encode(docs: DataFrame, rank_file: str, *, text: str = "text", offsets: bool = False) -> DataFrame:
    """Add ``ids`` (binary, little-endian unsigned 32-bit), ``decoded`` (binary) and, on request, ``offsets``.

    ``rank_file`` is a path on the driver; Spark ships the file to every executor. A
    null text counts as empty and has no tokens. Input columns of the added names are replaced;
    all rows stay, repeated ones too. An empty table gives an empty table.
    """
    docs.sparkSession.sparkContext.addFile(rank_file)
    name = os.path.basename(rank_file)
    added = ["ids", "decoded", *(["offsets"] if offsets else [])]
    kinds = {"ids": "binary", "decoded": "binary", "offsets": "array<struct<start:int,end:int>>"}
    rest = docs.drop(*[c for c in added if c != text])
    shape = rest.withColumns({f"__{c}": F.lit(None).cast(kinds[c]) for c in added}).schema

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _shared(name)
        pair = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            for part in slices(batch, [text]):
                ids = [bpe.encode(t or "") for t in part.column(batch.schema.get_field_index(text)).to_pylist()]
                columns = [pa.array(ids, pa.binary()), pa.array([bpe.decode(i) for i in ids], pa.binary())]
                if offsets:
                    spans = [[{"start": a, "end": b} for a, b in bpe.offsets(i)] for i in ids]
                    columns.append(pa.array(spans, pair))
                yield pa.RecordBatch.from_arrays([*part.columns, *columns], names=shape.names)

    done = rest.mapInArrow(run, shape)
    return done.select(*[c for c in rest.columns if c not in added], *[F.col(f"__{c}").alias(c) for c in added])


def token_digests(docs: DataFrame, rank_file: str) -> DataFrame:
    """Per document: token count and digests of its ids and of the bytes decoded from them."""
    coded = encode(docs.select("doc_id", "text"), rank_file)
    return coded.select(
        "doc_id",
        F.floor(F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Tokenize every whole document with the multilingual vocabulary and check the way back."""
    return token_digests(documents(spark, root), os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
