"""Chat turns as training tokens.

A turn reads ``### role: text</turn>`` and is put together from tokens, never by encoding that string: role and
text are encoded apart, and ids outside the vocabulary mark where a turn, its text and its end begin. The loss
mask covers the text of assistant turns and comes from prefix sums over the segment lengths. Strings in a text
that look like the marks are escaped with a backslash, so the formatted string can be taken apart again too.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

MARKS = ("### ", ": ", "</turn>\n")  # strings of the reserved ids: turn, text, end
LEARNED_ROLE = "assistant"

_CONTROL = re.compile(r"(\\*)(###|</turn>)|(\\+)\Z")
_ESCAPED = re.compile(r"(\\+)(###|</turn>|\Z)")


def escape(text: str) -> str:
    """Put an odd number of backslashes before every control string; ``unescape`` gives the text back.

    Backslashes at the end of a text are doubled, so that the mark that follows it never looks escaped.
    """
    return _CONTROL.sub(lambda m: m[3] * 2 if m[3] else m[1] * 2 + "\\" + m[2], text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: m[1][: len(m[1]) // 2] + m[2], text)


class ChatCodec:
    """Turns to tokens and masks, and back."""

    def __init__(self, tokenizer: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = True
        self.first_mark = self.tokenizer.get_vocab_size(with_added_tokens=True)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, roles: list[str], texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """The tokens and the loss mask of each turn."""
        kinds = sorted(set(roles))
        role_ids = dict(zip(kinds, self._encode([escape(role) for role in kinds])))
        contents = self._encode([escape(text) for text in texts])
        turn, text, end = ([self.first_mark + k] for k in range(3))
        flat = np.fromiter((i for role, ids in zip(roles, contents) for part in (turn, role_ids[role], text, ids, end) for i in part), dtype=np.int32)
        before = np.array([2 + len(role_ids[role]) for role in roles], dtype=np.int64)
        length = np.array([len(ids) for ids in contents], dtype=np.int64)
        ends = np.cumsum(before + length + 1)
        begins = ends - length - 1
        learned = np.array([role == LEARNED_ROLE for role in roles], dtype=np.int64)
        change = np.zeros(len(flat) + 1, dtype=np.int64)
        np.add.at(change, begins, learned)
        np.add.at(change, begins + length, -learned)
        mask = np.cumsum(change[:-1]).astype(np.int8)
        return np.split(flat, ends[:-1]), np.split(mask, ends[:-1])

    def decode(self, tokens: list[np.ndarray], masks: list[np.ndarray]) -> pd.DataFrame:
        """Role, text, text under the mask and length of the formatted string of each turn, from its tokens alone."""
        segments, learned = [], []
        for ids, mask in zip(tokens, masks):
            text_at = int(np.flatnonzero(ids == self.first_mark + 1)[0])
            segments += [ids[1:text_at].tolist(), ids[text_at + 1 : -1].tolist()]
            learned.append(ids[mask == 1].tolist())
        strings = self.tokenizer.decode_batch(segments, skip_special_tokens=False)
        roles, texts = strings[0::2], strings[1::2]
        return pd.DataFrame({
            "role": [unescape(x) for x in roles], "text": [unescape(x) for x in texts],
            "learned": [unescape(x) for x in self.tokenizer.decode_batch(learned, skip_special_tokens=False)],
            "chars": [len(a) + len(b) + sum(map(len, MARKS)) for a, b in zip(roles, texts)]})


def _read(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def format_turns(conversations: DataFrame, tokenizer_path: str) -> DataFrame:
    """(conv_id, turn, tokens, mask) for every row of ``conversations`` (conv_id, turn, role, text, other columns).

    ``tokenizer_path`` is a tokenizer file of the ``tokenizers`` library whose tokens decode to the exact text.
    A null role or text is empty. The tokens of a conversation are those of its turns in order.
    """
    tokenizer = conversations.sparkSession.sparkContext.broadcast(_read(tokenizer_path))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = ChatCodec(tokenizer.value)
        for batch in batches:
            for at in range(0, len(batch), 1_000):
                rows = batch.iloc[at : at + 1_000]
                tokens, masks = codec.encode(rows["role"].tolist(), rows["text"].tolist())
                yield pd.DataFrame({"conv_id": rows["conv_id"].array, "turn": rows["turn"].array, "tokens": tokens, "mask": masks})

    return conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")],
    ).mapInPandas(encode, "conv_id long, turn long, tokens array<int>, mask array<tinyint>")


def read_turns(formatted: DataFrame, tokenizer_path: str) -> DataFrame:
    """(conv_id, turn, role, text, learned, chars) of formatted turns; ``learned`` is the text under the mask."""
    tokenizer = formatted.sparkSession.sparkContext.broadcast(_read(tokenizer_path))

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = ChatCodec(tokenizer.value)
        for batch in batches:
            yield pd.concat([batch[["conv_id", "turn"]], codec.decode(batch["tokens"].tolist(), batch["mask"].tolist())], axis=1)

    return formatted.select("conv_id", "turn", "tokens", "mask").mapInPandas(
        decode, "conv_id long, turn long, role string, text string, learned string, chars long")


def summarize_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation with the digests of its turns and of the text to learn.

    ``turns`` comes from ``read_turns``. Rows are taken by turn; rows that repeat a turn number follow by role
    and text. A conversation streams through its task in order, so one of any length needs little memory.
    """

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, done = None, []
        for batch in batches:
            for conv_id, role, text, learned, chars in zip(*(batch[c].tolist() for c in ("conv_id", "role", "text", "learned", "chars"))):
                conv_id = None if pd.isna(conv_id) else int(conv_id)
                if current is None or current[0] != conv_id:
                    done += [_row(current)] if current else []
                    current = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                current[1] += 1
                current[2].update(f"{role}\n{text}\n".encode("utf-8", "surrogatepass"))
                current[3] += len(learned)
                current[4].update(learned.encode("utf-8", "surrogatepass"))
                current[5] += chars
            if done:
                yield _frame(done)
                done = []
        if current:
            yield _frame([_row(current)])

    return turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInPandas(
        digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def _row(state: list) -> list:
    return [x.hexdigest() if hasattr(x, "hexdigest") else x for x in state]


def _frame(rows: list[list]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]).astype({"conv_id": "Int64"})
