"""Repaired chats against a search through all edits; every chat here is made up for the test."""

import hashlib
import itertools
import random
import re

import pytest

from riverbed.llm import conversations
from riverbed.llm.conversations import audits, repaired

GOOD = re.compile(r"(s?(ua)+)?")


def faults(rows):
    seen, out = set(), []
    for _, role, text in rows:
        said = (text or "").strip(" \t\n\x0b\x0c\r")
        out.append("blank" if not said else "duplicate" if (role, text) in seen else None if said[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def brute(rows):
    """Cost, audit and repaired chat of the best of all edits."""
    found, best = faults(rows), None
    inserted = [(), ("u",), ("a",), ("u", "a"), ("a", "u")]
    for gaps in itertools.product(inserted, repeat=len(rows) + 1):
        for edits in itertools.product("KDua", repeat=len(rows)):
            cost, audit, chat = 0, "", []
            for k, gap in enumerate(gaps):
                for role in gap:
                    cost, audit = cost + 2, audit + "I"
                    chat.append(({"u": "user", "a": "assistant"}[role], ""))
                if k == len(rows):
                    break
                _, role, text = rows[k]
                if edits[k] == "D":
                    cost, audit = cost + 3, audit + "D"
                    continue
                if found[k] in ("blank", "duplicate"):
                    break
                cost += found[k] == "truncated"
                if edits[k] == "K":
                    audit += "K"
                    chat.append((role or "", text))
                else:
                    cost, audit = cost + 2, audit + "R"
                    chat.append(({"u": "user", "a": "assistant"}[edits[k]], text))
            else:
                continue
            if k == len(rows) and GOOD.fullmatch("".join(role[:1] or "?" for role, _ in chat)) and (best is None or (cost, audit) < best[:2]):
                best = cost, audit, chat
    return best


def made_up(n, length, seed):
    rng = random.Random(seed)
    texts = ["Yes.", "No!", "cut of", " ", None, "Why? ", "Fine.\n"]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None, ""]
    return {i: [(k, rng.choice(roles), rng.choice(texts)) for k in range(rng.randint(1, length))] for i in range(n)}


def test_equals_a_search_through_all_edits(spark):
    chats = made_up(40, 3, 1)
    rows = [(i, *m, 0) for i, chat in chats.items() for m in chat]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost int").repartition(4)
    got = {r.conv_id: r for r in audits(frame).collect()}
    assert len(got) == len(chats)
    for i, chat in chats.items():
        cost, audit, chat_then = brute(chat)
        text = "\n".join(f"{role}:{said}" for role, said in chat_then)
        assert (got[i].cost, got[i].audit, got[i].repaired_sha256) == (cost, audit, hashlib.sha256(text.encode()).hexdigest())
        found = faults([(t, r or "", x or "") for t, r, x in chat])
        assert [got[i].blank, got[i].duplicate, got[i].truncated] == [found.count(k) for k in ("blank", "duplicate", "truncated")]


def by_strings(rows):
    """The same dynamic programme with whole audits as strings."""
    states = {"": (0, "")}

    def put(at, state, option):
        at[state] = min(at.get(state, option), option)

    def insert():
        for state in ("", "s", "a"):
            if state in states:
                put(states, "u", (states[state][0] + 2, states[state][1] + "I"))
        put(states, "a", (states["u"][0] + 2, states["u"][1] + "I"))

    for (_, role, _), fault in zip(rows, faults(rows)):
        insert()
        after = {}
        for state, (cost, audit) in states.items():
            put(after, state, (cost + 3, audit + "D"))
            if fault not in ("blank", "duplicate"):
                cost += fault == "truncated"
                if state + (role or "?")[0] in ("s", "u", "su", "au", "ua"):
                    put(after, role[0], (cost, audit + "K"))
                put(after, "a" if state == "u" else "u", (cost + 2, audit + "R"))
        states = after
    insert()
    return min(states[k] for k in ("", "a") if k in states)


@pytest.mark.parametrize("prime", [conversations.PRIME, 3])
def test_long_chats_leave_in_parts_and_equal_hashes_do_no_harm(spark, monkeypatch, prime):
    monkeypatch.setattr(conversations, "PRIME", prime)
    rng = random.Random(9)
    for _ in range(20):
        texts = [rng.choice(["Yes.", "cut", " "]) if rng.random() < 0.3 else f"{k}." for k in range(400)]
        rows = [(k, rng.choice(["user", "assistant", "assistant", "system", None]), t) for k, t in enumerate(texts)]
        repair, edits = conversations.Repair(), []
        for k, row in enumerate(rows):
            repair.read(*row)
            if k % 16 == 15:
                edits += repair.settle()
        assert len(edits) > 300
        edits += repair.end()
        assert "".join(e.edit for e in edits) == by_strings(rows)[1]
        assert [e.message.turn for e in edits if e.message] == list(range(400))


def test_odd_rows(spark):
    rows = [(1, 2, "assistant", "Hello."), (1, None, "user", "Hi!"), (1, 7, "user", "Bye"), (None, None, None, None), (2, 4, "system", "Be kind.")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: (r.gaps, r.blank, r.truncated, r.illegal, r.cost, r.audit) for r in audits(frame).collect()}
    assert got == {1: (4, 0, 1, 0, 3, "KKD"), None: (0, 1, 0, 0, 3, "D"), 2: (0, 0, 0, 0, 3, "D")}
    chat = [(r.edit, r.fault, r.role, r.text) for r in repaired(frame.where("conv_id = 1")).orderBy("step").collect()]
    assert chat == [("K", None, "user", "Hi!"), ("K", None, "assistant", "Hello."), ("D", "truncated", "user", "Bye")]
    assert audits(frame.where("conv_id = 5")).count() == 0
