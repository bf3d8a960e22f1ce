"""Conversations as training text with an aligned loss mask.

Whole conversations are rendered with control strings around every turn
and encoded once, with the characters each token covers. The turns to learn
are sorted spans of the same text, so a binary search tells for each token
whether it belongs to one. The control strings are tokens of their own, so
no token crosses the edge of a turn.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

#: A turn is TURN, role, TEXT, text, END.
TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
_PARSE = re.compile(re.escape(TURN) + "(.*?)" + re.escape(TEXT) + "(.*?)" + re.escape(END), re.S)
#: Characters after which a conversation goes on in a further row.
PART_CHARS = 1 << 20


def escape(text: str) -> str:
    """Text without ``<|``, which begins every control string: a backslash
    is added between the two, after any that stand there."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def parse(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts that a formatted conversation was made from."""
    return [(unescape(role), unescape(text)) for role, text in _PARSE.findall(formatted)]


def loss_texts(formatted: str, starts: Sequence[int], ends: Sequence[int], mask: Sequence[bool]) -> list[str]:
    """The texts under the loss mask, one per unbroken run of characters."""
    runs: list[list[int]] = []
    for start, end in zip(np.asarray(starts)[mask].tolist(), np.asarray(ends)[mask].tolist()):
        if runs and start <= runs[-1][1]:
            runs[-1][1] = max(end, runs[-1][1])
        else:
            runs.append([start, end])
    return [unescape(formatted[start:end]) for start, end in runs]


class _Encoder:
    def __init__(self, tokenizer_file: str, learn_roles: Sequence[str]):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.add_special_tokens([AddedToken(t, normalized=False) for t in (TURN, TEXT, END)])
        self.learn = set(learn_roles)

    def encode(self, turns: list[tuple[str, str]]) -> dict:
        pieces, spans, at = [], [], 0
        for role, text in turns:
            head, body = TURN + escape(role) + TEXT, escape(text)
            if role in self.learn and body:
                spans.append((at + len(head), at + len(head) + len(body)))
            pieces += [head, body, END]
            at += len(head) + len(body) + len(END)
        formatted = "".join(pieces)
        encoded = self.tokenizer.encode(formatted, add_special_tokens=False)
        starts, ends = np.array(encoded.offsets, dtype=np.int32).reshape(-1, 2).T
        first, last = np.array(spans, dtype=np.int32).reshape(-1, 2).T
        nearest = np.searchsorted(first, starts, side="right") - 1
        mask = (nearest >= 0) & (ends <= last[nearest]) if len(last) else np.zeros(len(starts), dtype=bool)
        return {"formatted": formatted, "token_ids": encoded.ids, "token_starts": starts, "token_ends": ends,
                "loss_mask": mask}


def format_conversations(turns: DataFrame, tokenizer_file: str, learn_roles: Sequence[str] = ("assistant",)) -> DataFrame:
    """Render and encode conversations given as rows ``conv_id``, ``turn``,
    ``role``, ``text``; other columns are ignored.

    Returns rows ``conv_id``, ``part``, ``formatted``, and one entry per
    token in ``token_ids``, ``token_starts`` and ``token_ends`` (characters
    of ``formatted``) and ``loss_mask``. A conversation is one row with part
    0, unless it passes ``PART_CHARS``: then it goes on, at a turn, in
    further parts, so a conversation of any length needs bounded memory. The
    parts stand in order within one partition.

    Turns are ordered by ``turn``, then role and text; repeated rows are
    repeated turns. NULL roles and texts are empty, and rows without a
    ``conv_id`` form one conversation. ``tokenizer_file`` is a tokenizer
    of the ``tokenizers`` library that every executor can read.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _Encoder(tokenizer_file, learn_roles)
        rows = (row for batch in batches for row in zip(batch["conv_id"], batch["role"], batch["text"]))
        done: list[dict] = []
        size = 0
        for conv, members in groupby(rows, key=lambda row: None if pd.isna(row[0]) else int(row[0])):
            part, turns, chars = 0, [], 0
            for _, role, text in members:
                if turns and chars > PART_CHARS:
                    yield pd.DataFrame([{"conv_id": conv, "part": part, **encoder.encode(turns)}])
                    part, turns, chars = part + 1, [], 0
                turns.append((role, text))
                chars += len(text)
            done.append({"conv_id": conv, "part": part, **encoder.encode(turns)})
            size += chars
            if size > PART_CHARS or part:
                yield pd.DataFrame(done)
                done, size = [], 0
        if done:
            yield pd.DataFrame(done)

    ordered = turns.select(F.col("conv_id").cast("long"), "turn", F.coalesce("role", F.lit("")).alias("role"),
                           F.coalesce("text", F.lit("")).alias("text"))
    return (ordered.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInPandas(run, "conv_id long, part int, formatted string, token_ids array<int>, "
                              "token_starts array<int>, token_ends array<int>, loss_mask array<boolean>"))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What the output of ``format_conversations`` holds, read back from it.

    Per conversation: ``n_turns``; ``turns_sha256`` over role, line break,
    text and line break of every turn; ``loss_chars`` and ``loss_sha256`` of
    the text under the loss mask; ``formatted_chars``.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        open_: dict | None = None
        for batch in batches:
            out = []
            for row in batch.itertuples(index=False):
                if row.part == 0:
                    out += [open_] if open_ else []
                    open_ = {"conv_id": None if pd.isna(row.conv_id) else int(row.conv_id), "n_turns": 0,
                             "turns": hashlib.sha256(), "loss_chars": 0, "loss": hashlib.sha256(), "formatted_chars": 0}
                for role, text in parse(row.formatted):
                    open_["n_turns"] += 1
                    open_["turns"].update(f"{role}\n{text}\n".encode())
                for text in loss_texts(row.formatted, row.token_starts, row.token_ends, row.loss_mask):
                    open_["loss_chars"] += len(text)
                    open_["loss"].update(text.encode())
                open_["formatted_chars"] += len(row.formatted)
            yield frame(out)
        yield frame([open_] if open_ else [])

    def frame(rows: list[dict]) -> pd.DataFrame:
        return pd.DataFrame(
            [(r["conv_id"], r["n_turns"], r["turns"].hexdigest(), r["loss_chars"], r["loss"].hexdigest(),
              r["formatted_chars"]) for r in rows],
            columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return formatted.mapInPandas(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                      "loss_sha256 string, formatted_chars long")
