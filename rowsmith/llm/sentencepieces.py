"""Encoding and decoding with a SentencePiece model through the ``tokenizers`` library.

The model file is a protocol buffer. Its fields are read here and turned into the same tokenizer in the other
library, whose batches run on several threads: the normaliser, the marker that stands for a space, the pieces
with their scores (unigram models) or merges (BPE models), and bytes for characters without a piece.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from tokenizers import AddedToken, Regex, Tokenizer, models, normalizers, pre_tokenizers

from rowsmith.llm.words import text_chunks

SPACE = "▁"
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
UNIGRAM, BPE = 1, 2

_STRETCH = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")


@dataclass
class Model:
    """The fields of a model file that decide how texts are encoded."""

    pieces: list[tuple[str, float, int]] = field(default_factory=list)  # piece, score, type
    kind: int = UNIGRAM
    charsmap: bytes = b""
    dummy_prefix: bool = True
    squeeze_spaces: bool = True
    escape_spaces: bool = True


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """``(number, value)`` of each field of a protocol buffer message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 0x7F) << shift
            if byte < 0x80:
                return value
            shift += 7

    while at < len(data):
        key = varint()
        wire = key & 7
        if wire == 0:
            yield key >> 3, varint()
        else:
            size = {1: 8, 5: 4}.get(wire) or varint()
            yield key >> 3, data[at : at + size]
            at += size


def parse_model(data: bytes) -> Model:
    """Read a SentencePiece model file; fields left out have the format's defaults."""
    model = Model()
    for number, value in _fields(data):
        if number == 1:
            parts = dict(_fields(value))
            score = struct.unpack("<f", parts[2])[0] if 2 in parts else 0.0
            model.pieces.append((parts.get(1, b"").decode("utf-8"), score, parts.get(3, NORMAL)))
        elif number == 2:
            model.kind = dict(_fields(value)).get(3, UNIGRAM)
        elif number == 3:
            rules = dict(_fields(value))
            model.charsmap = rules.get(2, b"")
            model.dummy_prefix, model.squeeze_spaces, model.escape_spaces = (bool(rules.get(k, 1)) for k in (3, 4, 5))
    if model.kind not in (UNIGRAM, BPE):
        raise ValueError("only unigram and BPE models can be rebuilt")
    if not model.escape_spaces:
        raise ValueError("models that keep spaces as they are can't be rebuilt")
    return model


def _merges(model: Model) -> list[tuple[str, str]]:
    """Every way to join two pieces into a third, best-scored result first, as the model applies them."""
    rank = {piece: (-score, at) for at, (piece, score, kind) in enumerate(model.pieces) if kind == NORMAL}
    joins = [(rank[piece], cut, piece) for piece in rank for cut in range(1, len(piece))
             if piece[:cut] in rank and piece[cut:] in rank]
    return [(piece[:cut], piece[cut:]) for _, cut, piece in sorted(joins)]


def build_tokenizer(model: Model) -> Tokenizer:
    """A tokenizer that gives the ids of the SentencePiece model."""
    unknown = next(at for at, (_, _, kind) in enumerate(model.pieces) if kind == UNKNOWN)
    with_bytes = any(kind == BYTE for _, _, kind in model.pieces)
    if model.kind == BPE:
        core = models.BPE({piece: at for at, (piece, _, _) in enumerate(model.pieces)}, _merges(model),
                          unk_token=model.pieces[unknown][0], fuse_unk=True, byte_fallback=with_bytes)
    else:
        core = models.Unigram([(piece, score) for piece, score, _ in model.pieces], unk_id=unknown, byte_fallback=with_bytes)
    tokenizer = Tokenizer(core)
    steps = [normalizers.Precompiled(model.charsmap)] if model.charsmap else []
    if model.squeeze_spaces:
        steps += [normalizers.Replace(Regex("^ +| +$"), ""), normalizers.Replace(Regex(" {2,}"), " ")]
    if model.dummy_prefix:
        steps.append(normalizers.Prepend(SPACE))
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", SPACE)])
    if not any(SPACE in piece.lstrip(SPACE) for piece, _, kind in model.pieces if kind == NORMAL):
        # No piece goes on past a space after other characters, so stretches between can be encoded apart.
        tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(f"{SPACE}+[^{SPACE}]*"), "isolated")
    tokenizer.add_tokens([AddedToken(piece, normalized=False) for piece, _, kind in model.pieces if kind == USER_DEFINED])
    return tokenizer


class PieceCodec:
    """Encodes and decodes many texts. Stretches from one space to the next recur, so each is encoded once."""

    HELD_STRETCHES = 600_000

    def __init__(self, model: Model) -> None:
        self.model, self.tokenizer = model, build_tokenizer(model)
        self.apart = self.tokenizer.pre_tokenizer is not None and all(kind != USER_DEFINED for _, _, kind in model.pieces)
        self.plain = not (model.charsmap or model.squeeze_spaces)
        self.inner = Tokenizer(self.tokenizer.model)
        self.known: dict[str, list[int]] = {}
        self.bytes = [bytes([int(piece[3:5], 16)]) if kind == BYTE else b"" if kind == CONTROL else piece.replace(SPACE, " ").encode("utf-8")
                      for piece, _, kind in model.pieces]

    def _stretches(self, text: str) -> list[str]:
        """The text cut before each run of spaces, without the marker that every stretch of a plain text starts with."""
        if self.plain and self.model.dummy_prefix and text and SPACE not in text:
            words = text.split(" ")
            if "" not in words:
                return words
        if not self.plain:
            text = self.tokenizer.normalizer.normalize_str(text)
        elif text:
            text = SPACE * self.model.dummy_prefix + text.replace(" ", SPACE)
        # Stretches that differ from a marked word keep all their markers, after one that no word begins with.
        return [" " + part for part in _STRETCH.findall(text)]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if not self.apart:
            return [np.array(x.ids, dtype=np.int32) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        stretches = [self._stretches(text) for text in texts]
        if len(self.known) > self.HELD_STRETCHES:
            self.known.clear()
        new = [x for x in dict.fromkeys(chain.from_iterable(stretches)) if x not in self.known]
        whole = [x[1:] if x[0] == " " else SPACE + x for x in new]
        self.known.update(zip(new, (x.ids for x in self.inner.encode_batch_fast(whole, add_special_tokens=False))))
        return [np.fromiter(chain.from_iterable(map(self.known.__getitem__, parts)), dtype=np.int32) for parts in stretches]

    def decode(self, ids: np.ndarray) -> str:
        text = b"".join(map(self.bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text.removeprefix(" ") if self.model.dummy_prefix else text


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """(doc_id, text) of rows with doc_id and tokens; null tokens give a null text."""
    with open(model_path, "rb") as file:
        data = file.read()

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = PieceCodec(parse_model(data))
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"].array, "text": [None if x is None else codec.decode(x) for x in batch["tokens"]]})

    return encoded.selectExpr("CAST(doc_id AS long) AS doc_id", "tokens").mapInPandas(decode, "doc_id long, text string")


def encode_documents(docs: DataFrame, model_path: str, threads: int = 2, chunk_bytes: int = 1 << 20) -> DataFrame:
    """(doc_id, n_tokens, tokens, lossless) for every row of ``docs`` (doc_id, text, other columns).

    ``lossless`` tells whether the tokens decode to the very text; a model that normalises texts changes some.
    A null text has null tokens, an empty one has none. The model file is read where the job starts and sent
    to the tasks; each task encodes on ``threads`` threads.
    """
    with open(model_path, "rb") as file:
        data = file.read()

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "true" if threads > 1 else "false"
        os.environ.setdefault("RAYON_NUM_THREADS", str(threads))
        codec = PieceCodec(parse_model(data))
        for batch in batches:
            done = 0
            for raws in text_chunks(batch["text"], chunk_bytes):
                rows = batch.iloc[done : done + len(raws)]
                done += len(raws)
                texts = [text if isinstance(text, str) else "" for text in rows["text"]]
                ids = codec.encode(texts)
                missing = rows["text"].isna().to_numpy()
                yield pd.DataFrame({
                    "doc_id": rows["doc_id"].array, "n_tokens": [len(x) for x in ids],
                    "tokens": [None if gone else x for gone, x in zip(missing, ids)],
                    "lossless": [codec.decode(x) == text for text, x in zip(texts, ids)]})

    return docs.selectExpr("CAST(doc_id AS long) AS doc_id", "CAST(text AS string) AS text").mapInPandas(
        encode, "doc_id long, n_tokens long, tokens array<int>, lossless boolean")
