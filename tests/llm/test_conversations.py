"""Repair of conversations against a search through all edits.  All chat turns are made up for the tests."""

import hashlib
import heapq
import random
import re

import pytest

from murmur.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, extra string"


def faults(messages):
    seen, found = set(), []
    for role, text in messages:
        words = re.findall(r"[^\x20\x09-\x0D]", text)
        found.append("blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else "")
        seen.add((role, text))
    return found


def cheapest(messages):
    """(cost, audit, repaired messages) by trying edits in order of cost, then audit."""
    found = faults(messages)
    queue = [(0, "", 0, ())]
    done = set()
    while queue:
        cost, audit, at, kept = heapq.heappop(queue)
        initials = "".join(role[:1] or "-" for role, _ in kept)
        if at == len(messages) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, kept
        last = (at, initials[-1:])
        if last in done or not re.fullmatch("s?(ua)*u?", initials):
            continue
        done.add(last)
        wanted = "assistant" if initials[-1:] == "u" else "user"
        heapq.heappush(queue, (cost + 2, audit + "I", at, (*kept, (wanted, ""))))
        if at < len(messages):
            role, text = messages[at]
            extra = found[at] == "truncated"
            heapq.heappush(queue, (cost + 3, audit + "D", at + 1, kept))
            if found[at] in ("", "truncated"):
                heapq.heappush(queue, (cost + extra, audit + "K", at + 1, (*kept, (role, text))))
                heapq.heappush(queue, (cost + 2 + extra, audit + "R", at + 1, (*kept, (wanted, text))))


def chats(seed, count=120):
    rnd = random.Random(seed)
    texts = ["Hi.", "Yes", "No!", "", " \n", "Why?", "Because", "é.", None] + [f"Line {k}." for k in range(30)]
    rows = []
    for conv in range(count):
        for turn in range(rnd.choice((1, 2, 5, 8, 14))):
            role = rnd.choice(("system", "user", "user", "assistant", "assistant", "tool", None))
            rows.append((conv, rnd.choice((None, turn, turn, turn, turn + 1)), role, rnd.choice(texts), "x"))
    return rows + [(1000, k, "user", f"Again {k}.", None) for k in range(75)]


@pytest.mark.parametrize("block", [conversations.BLOCK_MESSAGES, 8])
def test_repairs_are_the_cheapest_and_least(spark, monkeypatch, block):
    monkeypatch.setattr(conversations, "BLOCK_MESSAGES", block)
    rows = chats(block)
    by_conv = {}
    for conv, turn, role, text, _ in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", (r[3] or "").encode())):
        by_conv.setdefault(conv, []).append((turn, role or "", text or ""))
    found = {r.conv_id: r for r in conversations.repair_report(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()}
    assert found.keys() == by_conv.keys()
    for conv, messages in by_conv.items():
        own = [m[1:] for m in messages]
        cost, audit, kept = cheapest(own)
        row = found[conv]
        assert (row.cost, row.audit) == (cost, audit), own
        assert row.repaired_sha256 == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in kept).encode()).hexdigest()
        kinds = faults(own)
        assert [row.blank, row.duplicate, row.truncated] == [kinds.count(k) for k in ("blank", "duplicate", "truncated")]
        assert row.illegal == sum((a[0][:1] + b[0][:1]) not in ("su", "ua", "au") for a, b in zip(own, own[1:], strict=False))
        turns = {t for t, _, _ in messages if t is not None}
        assert row.gaps == (max(turns) - min(turns) + 1 - len(turns) if turns else 0)


def test_no_conversations(spark):
    assert conversations.repair_report(spark.createDataFrame([], SCHEMA)).count() == 0
