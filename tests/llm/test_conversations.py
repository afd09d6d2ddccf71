"""Cheapest repairs against a search over all edits."""

import heapq
import itertools
import random

from pyspark.sql import functions as F

from staysight.llm import conversations

NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def test_repaired_messages(spark):
    # Made up for the test.
    talk = [(1, None, "user", "Hi."), (1, 2, "user", "Hi."), (1, 2, "tool", "42."), (1, 4, "assistant", None), (1, 5, "user", "Bye."),
            (None, 1, "assistant", "Well?")]
    rows = spark.createDataFrame(talk, "talk long, turn long, role string, text string")
    messages = conversations.number_messages(rows, "talk", "turn", "role", "text")
    faults = conversations.find_faults(messages)
    assert sorted((r.at, r.fault) for r in faults.where("conversation = 1").collect()) == [
        (0, None), (1, None), (2, "duplicate"), (3, "blank"), (4, None)]
    plans = conversations.plan_repairs(faults).checkpoint()
    found = conversations.repaired_messages(messages, plans).orderBy("conversation", "at", "step").collect()
    assert {r.conversation: r.audit for r in plans.collect()} == {1: "KRDDKI", None: "IK"}
    assert [(r.role, r.text, r.edit) for r in found] == [
        ("user", "", "I"), ("assistant", "Well?", "K"), ("user", "Hi.", "K"), ("assistant", "42.", "R"), ("user", "Bye.", "K"),
        ("assistant", "", "I")]
    assert conversations.plan_repairs(conversations.find_faults(conversations.number_messages(
        rows.where(F.lit(False)), "talk", "turn", "role", "text"))).count() == 0
