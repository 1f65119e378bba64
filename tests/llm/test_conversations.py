"""Conversation repair on turns made up for these tests."""

from __future__ import annotations

from clientele.llm import conversations

TURNS = "conv_id string, turn long, role string, text string, fault int, edit int"


def _turns(spark, *convs):
    rows = [(conv, turn, role, text, 1, 2) for conv, turns in convs for turn, role, text in turns]
    return spark.createDataFrame(rows, TURNS).repartition(3)


def test_repairs_and_their_reports(spark):
    turns = _turns(
        spark,
        ("whole", [(0, "system", "Be kind."), (1, "user", "Hi!"), (2, "assistant", "Hello.")]),
        ("answer missing", [(0, "user", "Hi!")]),
        ("twice", [(0, "user", "Hi!"), (0, "user", "Hi!"), (4, "assistant", "Well, no")]),
        (None, [(None, None, None), (None, "assistant", "Yes.")]),
        ("lone system", [(3, "system", "x.")]),
    )
    got = {r.conv_id: r for r in conversations.repair_report(turns).collect()}
    assert {c: r.audit for c, r in got.items()} == {
        "whole": "KKK", "answer missing": "KI", "twice": "KDK", None: "DIK", "lone system": "D"}
    assert {c: r.cost for c, r in got.items()} == {"whole": 0, "answer missing": 3, "twice": 7, None: 7, "lone system": 4}
    twice = got["twice"]
    assert (twice.gaps, twice.blank, twice.duplicate, twice.truncated, twice.illegal) == (3, 0, 1, 1, 1)
    left = conversations.repaired_turns(turns)
    assert left.columns == ["conv_id", "turn", "role", "text"]
    assert sorted((r.turn, r.role, r.text) for r in left.where("conv_id IS NULL").collect()) == [(0, "user", ""), (1, "assistant", "Yes.")]


def test_conversations_without_turns_are_reported_when_named(spark):
    turns = _turns(spark, ("a", [(0, "user", "Hi!")]))
    named = conversations.repair_report(turns.limit(0), conversations=turns).collect()
    assert [(r.conv_id, r.cost, r.audit) for r in named] == [("a", 0, "")]
    assert conversations.repair_report(turns.limit(0)).count() == 0


def test_a_giant_conversation_spans_many_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    try:
        roles = "CASE WHEN id % 2 = 0 THEN 'user' ELSE 'assistant' END"
        turns = spark.range(5001).selectExpr(
            "1 AS conv_id", "id AS turn", f"{roles} AS role", "concat(repeat('x', IF(id = 9, 3000000, 1)), id, '.') AS text")
        report = conversations.repair_report(turns.repartition(7)).first()
        numbers = [r.turn for r in conversations.repaired_turns(turns).collect()]
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert (report.cost, report.audit, report.gaps) == (3, "K" * 5001 + "I", 0)
    assert numbers == list(range(5002))
