import hashlib
import random

from paperlake.llm.chats import END, START, chat_digests, format_chats


def test_round_trip_of_texts_full_of_control_strings(spark):
    """The turns are made up from the template's own control strings."""
    rng = random.Random(1)
    bits = [START, END, END + "\n", "\\", "\\\\", ": ", "#", "## ", "<", "/turn>", "\n", "a", "é😀", " ", "$1"]
    rows = [(c, t, rng.choice(["user", "assistant", "a: b", "x:", "### s", ""]), "".join(rng.choices(bits, k=rng.randrange(0, 9)))) for c in range(150) for t in range(rng.randrange(1, 5))]
    rows += [(900, 1, "assistant", "second"), (900, 0, None, None), (900, 1, "assistant", "second"), (900, None, "user", "last"), (901, 0, "assistant", "long " * 60_000)]
    turns = spark.createDataFrame([(*r, "clash") for r in rows], "conv_id long, turn long, role string, text string, formatted string")
    formatted = format_chats(turns)
    got = {r.conv_id: r for r in chat_digests(formatted).collect()}
    length = {r.conv_id: len(r.formatted) for r in formatted.collect()}
    for conv in {r[0] for r in rows}:
        own = sorted(((t is None, t or 0, r or "", x or "") for c, t, r, x in rows if c == conv))
        said = "".join(f"{r}\n{x}\n" for _, _, r, x in own)
        learnt = "".join(x for _, _, r, x in own if r == "assistant")
        sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
        assert tuple(got[conv]) == (conv, len(own), sha(said), len(learnt), sha(learnt), length[conv])
    assert format_chats(turns.limit(0)).count() == 0


def test_plain_turns_stay_readable_and_conflicts_are_escaped(spark):
    turns = spark.createDataFrame([(1, 0, "user", "hi: # 1"), (1, 1, "assistant", "</turn> ok")], "conv_id int, turn int, role string, text string")
    row = format_chats(turns).first()
    assert row.formatted == "### user: hi: # 1</turn>\n### assistant: <\\/turn> ok</turn>\n"
    assert [row.formatted[s.start:s.start + s.length] for s in row.loss] == ["<\\/turn> ok"]
