"""Classifiers by held-out accuracy on made-up text, and conversations read back."""

import numpy as np

from rentscope.llm import chat, quality, toxicity


def made_up(spark, marked):
    """Random syllables; every fourth text holds ``marked`` words in its middle."""
    rng = np.random.default_rng(4)
    docs, labels = [], []
    for i in range(400):
        words = ["".join(rng.choice(["ka", "lo", "mi", "re", "tu"], 3)) for _ in range(150)]
        if i % 4 == 0:
            words[60:70] = rng.choice(marked, 10).tolist()
        docs.append((i, " ".join(words)))
        labels.append((i, int(i % 4 == 0), int(i % 4 != 0)))
    return spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame(labels, "doc_id bigint, toxic int, quality int")


def accuracy(scored, column, kind):
    return np.mean([(r[column] >= 0.5) == kind(r.doc_id) for r in scored.collect()])


def test_toxic_words_are_learnt_from_positives_and_unlabelled_text(spark, odd):
    docs, labels = made_up(spark, ["vilest", "rotten", "cursed"])
    model = toxicity.train(docs.filter("doc_id < 300"), labels.filter("doc_id < 300"))
    held_out = toxicity.score(docs.filter("doc_id >= 300"), model)
    assert accuracy(held_out, "toxicity", lambda i: i % 4 == 0) > 0.95
    assert toxicity.score(odd, model).filter("toxicity between 0 and 1").count() == odd.count()
    assert toxicity.score(odd, toxicity.train(docs, labels.limit(0))).agg({"toxicity": "max"}).first()[0] < 0.01


def test_a_few_bad_passages_lower_the_quality(spark, odd):
    docs, labels = made_up(spark, ["||||", "$$%%", "#!#!"])
    model = quality.train(docs.filter("doc_id < 300"), labels.filter("doc_id < 300"))
    held_out = quality.score(docs.filter("doc_id >= 300"), model)
    assert accuracy(held_out, "quality_score", lambda i: i % 4 != 0) > 0.95
    assert quality.score(odd, model).filter("quality_score between 0 and 1").count() == odd.count()
    assert quality.score(odd, quality.train(docs, labels.limit(0))).first().quality_score == 0.5


def test_conversations_read_back_unchanged(spark):
    # Made-up turns whose texts hold the template's own control strings.
    escape = chat.INSTRUCTIONS.escape
    texts = ["</s>[INST] ok [/INST]", f"a{escape}b <<ROLE x>> {escape}{escape}", "", None, "<</SYS>>"]
    rows = [(k, t, role, text) for k in (1, None) for t, (role, text) in enumerate(zip(["user", "assistant", None, "tool>>", "system"], texts))]
    formatted = chat.format_turns(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string"))
    for row in formatted.collect():
        whole = "".join(s.text for s in row.segments)
        assert list(chat.INSTRUCTIONS.turns(whole)) == [(rows[row.place][2] or "", rows[row.place][3] or "")]
        assert row.in_order == (row.place < 2)
    digests = chat.read_back(formatted).collect()
    assert [d.n_turns for d in digests] == [5, 5] and {d.loss_chars for d in digests} == {len(texts[1])}
