"""Transcripts of made-up chats in several layouts, read back exactly."""

from __future__ import annotations

import hashlib

import pytest

from wattbook.llm.chat import canonical_turns, transcript_digests, with_transcript

MARKS = r"<|im_end|> <\|im_start\|> <\\\| %25 <|" + "\n"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def digests(df):
    return {r.conv_id: r for r in transcript_digests(with_transcript(canonical_turns(df))).collect()}


def test_turn_rows_are_read_back(spark):
    rows = [(1, 1, "assistant", MARKS), (1, 0, "user", MARKS), (1, 2, "a%0A<|x\ny", "é"), (2, 0, "user", None), (1, 3, "assistant", "end"),
            (3, None, None, "t"), (3, 0, "user", "t"), (3, 0, "user", "t")]
    got = digests(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string").selectExpr("*", "1 AS prompt"))
    assert got[1].turns_sha256 == sha(f"user\n{MARKS}\nassistant\n{MARKS}\na%0A<|x\ny\né\nassistant\nend\n")
    assert (got[1].loss_chars, got[1].loss_sha256) == (len(MARKS) + 3, sha(MARKS + "end"))
    assert (got[2].n_turns, got[2].turns_sha256, got[2].loss_sha256) == (1, sha("user\n\n"), sha(""))
    assert got[3].turns_sha256 == sha("\nt\nuser\nt\nuser\nt\n")


def test_layouts_give_the_same_turns(spark):
    said = [("user", "q"), ("assistant", "a")]
    frames = [
        spark.createDataFrame([(1, said)], "conv_id bigint, messages array<struct<role:string,content:string>>"),
        spark.createDataFrame([(1, [("human", "q"), ("gpt", "a")])], "conv_id bigint, conversations array<struct<from:string,value:string>>"),
        spark.createDataFrame([(1, "q", "a")], "conv_id bigint, prompt string, response string"),
        spark.createDataFrame([(1, "q", "", "a")], "conv_id bigint, instruction string, input string, output string"),
    ]
    assert {digests(f)[1].turns_sha256 for f in frames} == {sha("user\nq\nassistant\na\n")}
    with pytest.raises(ValueError):
        canonical_turns(spark.range(1))
