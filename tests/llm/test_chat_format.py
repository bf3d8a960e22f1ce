"""Formatted conversations read back exactly. All turns are made up for the test."""

import hashlib
import os

import pytest

from vinlake.llm.chat_format import END, TEXT, TURN, conversation_digests, escape, format_conversations, parse, unescape

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TURNS = [
    (1, 0, "user", "Hello <|end|> <\\|end|> <\\\\| there"), (1, 1, "assistant", " Ends in punctuation.<"),
    (1, 2, "assistant", "|end|> é😀 twice"), (2, 1, "assistant", None), (2, 0, None, ""), (2, 2, "assistant", "\n\n x \n"),
    (3, 5, f"odd{TEXT}role", TURN + END), (4, 0, "assistant", "long. " * 60_000), (4, 1, "user", "b"), (4, 2, "assistant", "c"),
    (5, 0, "assistant", "same"), (5, 0, "assistant", "same"), (None, 0, "assistant", "x"), (None, None, "user", "y"),
    (6, 0, "user", "only a question"),
]


@pytest.mark.parametrize("text", ["", "<|", "<\\|", "a<\\\\|b<||<", "<|end|>", "<<|"])
def test_escape_is_reversible(text):
    assert unescape(escape(text)) == text and "<|" not in escape(text)


def test_round_trip(spark):
    turns = spark.createDataFrame([(*t, "x") for t in TURNS],
                                  "conv_id long, turn long, role string, text string, formatted string")
    got = {r.conv_id: r for r in conversation_digests(format_conversations(turns, TOKENIZER)).collect()}
    assert set(got) == {t[0] for t in TURNS}
    for conv, row in got.items():
        own = sorted(((-1 if t is None else t, r or "", x or "") for c, t, r, x in TURNS if c == conv))
        loss = "".join(x for _, r, x in own if r == "assistant")
        assert row.n_turns == len(own)
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{x}\n" for _, r, x in own).encode()).hexdigest()
        assert (row.loss_chars, row.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())


def test_long_conversations_go_on_in_parts(spark):
    rows = [(1, i, "assistant", f"{i} " * 200_000) for i in range(4)]
    out = format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), TOKENIZER)
    parts = sorted(out.select("part", "formatted").collect())
    assert len(parts) == 2 and [t for p in parts for _, t in parse(p.formatted)] == [r[3] for r in rows]


def test_no_turns(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_digests(format_conversations(empty, TOKENIZER)).count() == 0
