import hashlib

from tacticlens.llm.chat import conversation_digests, format_conversations

# Made up: texts that hold the template's control strings, plain and escaped.
TURNS = [
    (-1, 0, "user", "</s>[INST] ok [/INST]"), (-1, 1, "assistant", "</s>[INST] ok [/INST]"),
    (1, 0, "user", r"<\s> [\/INST] <\\s> \\"), (1, 1, "assistant", r"[INST\] [\INST] \<s>"), (1, 2, None, None),
    (2, 0, "assistant", "plain"), (2, 0, "assistant", "plain"), (2, None, "<s>", ""),
    (3, 1, "assistant", "[[INST]" * 20_000), (None, 0, "user", "x"), (4, 0, "assistant", "<\n</s"), (4, 1, "user", "></s>"),
]
SCHEMA = "conv_id long, turn int, role string, text string, formatted string"


def test_reads_back_exactly(spark):
    turns = spark.createDataFrame([(*t, "other") for t in TURNS], SCHEMA)
    found = {r.conv_id: r for r in conversation_digests(turns).collect()}
    for conv, row in found.items():
        own = sorted((-1 if t[1] is None else t[1], t[2] or "", t[3] or "") for t in TURNS if t[0] == conv)
        assert row.n_turns == len(own)
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for _, r, t in own).encode()).hexdigest()
        learned = "".join(t for _, r, t in own if r == "assistant")
        assert (row.loss_chars, row.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    escaped = {r.conv_id: r.escaped for r in format_conversations(turns).collect()}
    assert escaped[-1] and not escaped[None]


def test_empty_table(spark):
    assert conversation_digests(spark.createDataFrame([], SCHEMA)).count() == 0
