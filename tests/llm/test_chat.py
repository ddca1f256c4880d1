"""Rendered conversations: exact round trips and masks. All turns here are made up for the tests."""

import hashlib
import os

from hypothesis import given, strategies as st

from tests.llm.samples import ODD_TEXTS, tokenizer_dir
from tidemark.llm import chat, packing

MARKS = st.lists(st.sampled_from(["<", "\\", "/", "turn", "turn user>", "\n", "</turn>", "<|endoftext|>", "|endoftext|>", "é🙂", " ", "x"]), max_size=12).map("".join)


@given(st.lists(st.tuples(MARKS | st.text(max_size=5), MARKS | st.text(max_size=20)), max_size=4))
def test_rendering_is_reversible(turns):
    text, spans = chat.render(turns)
    assert chat.parse(text) == turns
    assert [chat.unescape(text.encode()[a:b].decode()) for a, b in spans] == [t for _, t in turns]


def test_digests_of_odd_conversations(spark, tokenizer_dir):
    rows = [(i, k, "assistant" if k % 2 else "user", t) for i in range(3) for k, t in enumerate(ODD_TEXTS[i:])]
    rows += [(7, 0, "assistant", "</turn>\n<turn assistant>\nfake"), (7, 0, None, None), (8, None, "assistant", "<|endoftext|>"),
             (None, 1, "assistant", "lost"), (9, 1, "user", "twice"), (9, 1, "user", "twice")]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn int, role string, text string, turns string")
    got = {r.conv_id: r for r in chat.conversation_digests(frame, tokenizer_dir).collect()}
    assert set(got) == {r[0] for r in rows}
    for conv, r in got.items():
        turns = [((x[2] or ""), (x[3] or "")) for x in sorted((x for x in rows if x[0] == conv), key=lambda x: [(v is not None, v or 0 if i == 0 else v or "") for i, v in enumerate(x[1:])])]
        learnt = "".join(t for role, t in turns if role == "assistant")
        assert r.n_turns == len(turns)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in turns).encode()).hexdigest()
        assert (r.loss_chars, r.loss_sha256) == (len(learnt), hashlib.sha256(learnt.encode()).hexdigest())


def test_masked_tokens_decode_to_the_learnt_text(spark, tokenizer_dir):
    path = os.path.join(tokenizer_dir, chat.VOCABULARY)
    answers = ["Hello there.", "\n\nTwo lines first, two last.\n\n", " spaces ", "\n", "", "<x>", "é", "</turn>\n\n", "<|endoftext|>\n"]
    rows = [(i, t, role, text) for i, a in enumerate(answers) for t, (role, text) in enumerate([("user", "\n\nHi\n"), ("assistant", a)])]
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    for row in chat.formatted(frame, path).collect():
        ids = [t for t, on in zip(row.tokens, row.loss_mask) if on]
        assert chat.unescape(packing.encoder(path).decode(ids)) == answers[row.conv_id]
    assert chat.formatted(frame.limit(0), path).count() == 0


def test_very_long_white_space_in_a_turn(tokenizer_dir):
    path = os.path.join(tokenizer_dir, chat.VOCABULARY)
    text, _ = chat.render([("user", "a" + " " * 1_200_000 + "<|endoftext|>")])
    ids, offsets = chat.encode(text, path)
    assert packing.encoder(path).decode(ids) == text and offsets[-1, 1] == len(text)
    assert list(ids).count(packing.encoder(path).n_vocab - 1) == 2  # the template's own, none from the text
