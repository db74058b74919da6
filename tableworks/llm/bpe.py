"""Byte-level BPE encoding and decoding through a sentencepiece model.

The model is written straight from a rank file: every token becomes a piece whose
characters stand for its bytes and whose score is its negative rank, so sentencepiece
merges in the order of the ranks. Texts are split by the vocabulary's pattern and every
match is encoded alone.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import os
import struct
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableworks.llm.common import batches, table

#: How the published rank files split a text before merging. Letters come first and runs never
#: give characters back; both only save time, as no two branches can start a match alike.
SPLIT_PATTERN = r""" ?\p{L}++| ?\p{N}++|'(?:[stmd]|re|ve|ll)| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"

#: A byte is written as the character this far above it: letters that no normaliser touches.
BYTE_OFFSET = 0x100
TO_PIECE = {b: b + BYTE_OFFSET for b in range(256)}

#: Parts of texts remembered by a task, and the longest one worth remembering (characters).
CACHE_ENTRIES = 1_000_000
CACHE_CHARS = 40
#: Longest text counted by tiktoken, which fails on very long runs of white space.
TIKTOKEN_CHARS = 100_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank from a file with one base64 token and its rank a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _field(number: int, value: bytes | int | float) -> bytes:
    """One protocol-buffer field: bytes with a length, an integer, or a 32-bit float."""
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return _varint(number << 3) + _varint(value)
    return _varint(number << 3 | 2) + _varint(len(value)) + value


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    out.append(n)
    return bytes(out)


def as_piece(token: bytes) -> str:
    return token.decode("latin-1").translate(TO_PIECE)


def build_model(ranks: dict[bytes, int]) -> bytes:
    """A serialised sentencepiece BPE model with one piece for each rank.

    Piece ids are the positions in rank order; the unknown piece that the format asks for
    comes last and is never produced, as every single byte is a piece.
    """
    missing = [b for b in range(256) if bytes([b]) not in ranks]
    if missing:
        raise ValueError(f"the vocabulary lacks {len(missing)} single bytes")
    pieces = [
        _field(1, _field(1, as_piece(token).encode()) + _field(2, -float(rank)))
        for token, rank in sorted(ranks.items(), key=lambda x: x[1])
    ]
    pieces.append(_field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, 2)))
    absent = (1 << 64) - 1  # -1: the model has no such control piece
    trainer = _field(3, 2) + _field(40, len(ranks)) + b"".join(_field(n, absent) for n in (41, 42, 43))
    normalizer = _field(1, b"identity") + b"".join(_field(n, 0) for n in (3, 4, 5))
    return b"".join(pieces) + _field(2, trainer) + _field(3, normalizer)


class Codec:
    """Encodes texts to ids and ids to bytes with a model from :func:`build_model`."""

    def __init__(self, model: bytes, ids: np.ndarray, pattern: str = SPLIT_PATTERN) -> None:
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._ids = ids.tolist()
        self._split = regex.compile(pattern).findall
        pieces = [self._model.id_to_piece(i) for i in range(len(ids))]
        from_piece = {b + BYTE_OFFSET: b for b in range(256)}
        tokens = [p.translate(from_piece).encode("latin-1") for p in pieces]
        self._bytes_of = dict(zip(ids.tolist(), tokens, strict=True))
        self._whole = {t: struct.pack("<I", i) for i, t in self._bytes_of.items()}
        self._parts: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers.

        The pattern always starts a match at a space before a visible character, so the parts
        between such spaces encode alone and repeated ones are looked up.
        """
        first, *rest = text.split(" ")
        known = self._parts
        try:
            tail = b"".join([known[p] for p in rest])
        except KeyError:
            fresh = list(set(rest).difference(known))
            if any(not p or p[0].isspace() for p in fresh):
                return self._encode_matches([text])[0]
            if len(known) > CACHE_ENTRIES:
                known.clear()
                fresh = list(set(rest))
            known.update(zip(fresh, self._encode_matches([" " + p for p in fresh]), strict=True))
            tail = b"".join([known[p] for p in rest])
            for p in fresh:
                if len(p) > CACHE_CHARS:
                    del known[p]
        return self._encode_matches([first])[0] + tail

    def _encode_matches(self, texts: list[str]) -> list[bytes]:
        """Encode each match of the pattern alone; one that is a token as a whole is that token."""
        # A space and letters are one match, which spares most parts the pattern.
        matches = [[t] if t[1:].isalpha() and t[0] == " " else self._split(t) for t in texts]
        known: dict[str, bytes] = {}
        for words in matches:
            for w in words:
                if w not in known:
                    if (token := self._whole.get(w.encode())) is None:
                        token = self._merge(as_piece(w.encode()))
                    known[w] = token
        return [known[words[0]] if len(words) == 1 else b"".join([known[w] for w in words]) for words in matches]

    def _merge(self, piece: str) -> bytes:
        ids = self._ids
        return array("I", [ids[p] for p in self._model.encode(piece)]).tobytes()

    def decode(self, ids: bytes) -> bytes:
        of = self._bytes_of
        return b"".join([of[i] for i in np.frombuffer(ids, "<u4").tolist()])


def codec_parts(path: str) -> tuple[bytes, np.ndarray]:
    """What :class:`Codec` needs of a rank file; small enough to ship with a task."""
    ranks = read_ranks(path)
    return build_model(ranks), np.array(sorted(ranks.values()), "<u4")


def encode_texts(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text: ``id_col`` and ``ids`` (little-endian unsigned 32-bit integers).

    One row for each input row. A null text counts as empty and has no ids; a null id stays
    null; other columns of ``docs`` are not read, whatever their names.
    """
    parts = codec_parts(rank_file)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    out = pa.schema([("id", _arrow_type(rows)), ("ids", pa.binary())])

    def encode(parts_in: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(*parts)
        return batches(((i, codec.encode(t)) for b in parts_in for i, t in _rows(b)), out, 500)

    return rows.mapInArrow(encode, f"id {rows.schema['id'].dataType.simpleString()}, ids binary").withColumnRenamed("id", id_col)


def decode_ids(encoded: DataFrame, rank_file: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """The inverse of :func:`encode_texts`: ``id_col`` and ``decoded`` (bytes); null ids give no bytes."""
    parts = codec_parts(rank_file)
    rows = encoded.select(F.col(id_col).alias("id"), F.coalesce(ids_col, F.lit(b"")).alias("ids"))
    out = pa.schema([("id", _arrow_type(rows)), ("decoded", pa.binary())])

    def decode(parts_in: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(*parts)
        return batches(((i, codec.decode(t)) for b in parts_in for i, t in _rows(b)), out, 500)

    return rows.mapInArrow(decode, f"id {rows.schema['id'].dataType.simpleString()}, decoded binary").withColumnRenamed("id", id_col)


def token_counts(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``n_tokens`` (bigint) for every row; a null text has none."""
    ranks, parts = read_ranks(rank_file), codec_parts(rank_file)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    out = pa.schema([("id", _arrow_type(rows)), ("n_tokens", pa.int64())])

    def count(parts_in: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # tiktoken gives the same ids and is faster on words not seen before.
        short = tiktoken.Encoding("counts", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        codec = functools.cache(lambda: Codec(*parts))

        def size(text: str) -> int:
            return len(short.encode_ordinary(text)) if len(text) <= TIKTOKEN_CHARS else len(codec().encode(text)) // 4

        return batches(((i, size(t)) for b in parts_in for i, t in _rows(b)), out)

    return rows.mapInArrow(count, f"id {rows.schema['id'].dataType.simpleString()}, n_tokens bigint").withColumnRenamed("id", id_col)


def round_trip_digests(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode, decode and digest every text in one pass over it.

    Columns: ``id_col``, ``n_tokens`` bigint, ``ids_sha256`` (of the ids as little-endian
    unsigned 32-bit integers) and ``decoded_sha256`` (of the decoded bytes), both in
    lower-case hex. Rows are treated as in :func:`encode_texts`.
    """
    parts = codec_parts(rank_file)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    out = pa.schema(
        [("id", _arrow_type(rows)), ("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())]
    )

    def digest(parts_in: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(*parts)

        def each() -> Iterator[tuple[object, int, str, str]]:
            for batch in parts_in:
                for i, text in _rows(batch):
                    ids = codec.encode(text)
                    decoded = codec.decode(ids)
                    yield i, len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded).hexdigest()

        return batches(each(), out)

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(digest, f"id {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string").withColumnRenamed("id", id_col)


def _rows(batch: pa.RecordBatch) -> Iterator[tuple[object, object]]:
    """The two columns of a batch, row by row, so that one text at a time is a Python object."""
    ids, texts = batch.columns
    return ((i.as_py(), t.as_py()) for i, t in zip(ids, texts, strict=True))


def _arrow_type(rows: DataFrame) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(rows.schema["id"].dataType)


def rank_path(tokenizer_dir: str | None = None) -> str:
    """The multilingual rank file in ``tokenizer_dir``, by default the folder TOKENIZER_DIR names."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)


def encoding_report(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and round-trip digests of every document, to verify an encoded corpus."""
    return round_trip_digests(table(spark, folder, "documents"), rank_path())
