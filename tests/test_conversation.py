"""Chat history windows, transcripts, intents, replies and idempotent appends."""

from __future__ import annotations

import datetime as dt

HISTORY = "id BIGINT, user_id BIGINT, user_message STRING, ai_response STRING, timestamp TIMESTAMP_NTZ"


def _history(spark, counts):
    rows, i = [], 0
    for user, n in counts.items():
        for k in range(n):
            i += 1
            rows.append((i, user, f"m{k + 1}", f"r{k + 1}", dt.datetime(2024, 1, 1) + dt.timedelta(minutes=k)))
    return spark.createDataFrame(rows, HISTORY)


def test_answered_requests_are_not_asked_again(spark, sf_dir, tmp_path):
    from ledgerlens.plans import conversation

    asked = spark.sparkContext.accumulator(0)

    def reply(prompts):  # a stand-in for a model, made up for the test
        asked.add(len(prompts))
        return prompts.map(lambda p: f"answer to {len(p)} characters")

    store = str(tmp_path / "answers")
    first = sorted(map(tuple, conversation.chat_reply_batch(spark, sf_dir, reply, store).collect()))
    before = asked.value
    again = sorted(map(tuple, conversation.chat_reply_batch(spark, sf_dir, reply, store).collect()))
    assert before > 0 and asked.value == before
    assert again == first and any(r[5] and r[5].startswith("answer") for r in first)
