import hashlib

from pyspark.sql import functions as F

from basketflow.llm import chat

TURNS = "conv_id long, turn long, role string, text string"
#: Made-up turns; some texts hold control strings on purpose.
ROWS = [
    (1, 0, "system", "be nice"), (1, 1, "user", "hi <|end|> </s>[INST] ok [/INST]"), (1, 2, "assistant", "a\\b <\\|end|> <\\\\|"),
    (1, 3, "user", "more"), (1, 4, "assistant", "<<SYS>>x<</SYS>> <s>"), (1, 5, "user", "unanswered"),
    (2, 0, "assistant", ""), (3, 0, "user", None), (3, 0, None, "tie"), (3, None, "assistant", "late"), (3, None, "assistant", "late"),
    (None, 1, "assistant", "größe 漢字"), (4, 0, "<|text|>", "<|turn|>"),
]


def test_round_trip(spark):
    turns = spark.createDataFrame(ROWS, TURNS)
    got = {r["conv_id"]: r for r in chat.read_back(chat.format_replies(turns)).collect()}
    for conv in {r[0] for r in ROWS}:
        rows = sorted(((r[1] is None, r[1] or 0, r[2] or "", r[3] or "") for r in ROWS if r[0] == conv))
        replies = "".join(text for *_, role, text in rows if role == "assistant")
        told = "".join(f"{role}\n{text}\n" for *_, role, text in rows)
        r = got[conv]
        assert (r["n_turns"], r["loss_chars"]) == (len(rows), len(replies))
        assert r["turns_sha256"] == hashlib.sha256(told.encode()).hexdigest()
        assert r["loss_sha256"] == hashlib.sha256(replies.encode()).hexdigest()


def test_one_example_per_reply(spark):
    examples = chat.format_replies(spark.createDataFrame(ROWS, TURNS)).where("conv_id = 1").orderBy("example").collect()
    assert [(r["example"], r["loss_chars"] > 0) for r in examples] == [(2, True), (4, True), (5, False)]
    assert examples[1]["formatted"].startswith(examples[0]["formatted"])


def test_stays_in_spark(spark):
    plan = chat.read_back(chat.format_replies(spark.createDataFrame(ROWS, TURNS).where(F.col("turn") < 9)))
    assert "Python" not in plan._jdf.queryExecution().toString() and chat.format_replies(spark.createDataFrame([], TURNS)).count() == 0
