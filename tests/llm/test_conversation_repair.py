import hashlib
import itertools
import random
import re

from pricewatch.llm import conversation_repair
from pricewatch.llm.conversation_repair import Audit, Conversation

SCHEMA = "conv_id long, turn long, role string, text string"
LEGAL = {"": "su", "s": "u", "u": "a", "a": "u"}


def legal(roles: str) -> bool:
    return re.fullmatch("(s?(ua)+)?", roles) is not None


def cheapest(turns: list[tuple[str, bool, bool]], max_inserts: int = 3) -> tuple[int, str]:
    """Every choice of edits for turns of (initial, must go, truncated), tried one by one."""
    found = []
    n = len(turns)
    for edits in itertools.product("DKR", repeat=n):
        if any(e != "D" and t[1] for e, t in zip(edits, turns)):
            continue
        for inserts in itertools.product(range(max_inserts), repeat=n + 1):
            if sum(inserts) > max_inserts:
                continue
            letters = "".join("I" * k + e for k, e in zip(inserts, [*edits, ""]))
            kept = [t[0] if e == "K" else "?" for e, t in zip(edits, turns) if e != "D"]
            shape = ""
            for k, e in zip(inserts, [*edits, ""]):
                shape += "?" * k + (kept.pop(0) if e in ("K", "R") else "")
            # A free place takes the user or the assistant.
            if any(legal("".join(roles)) for roles in itertools.product(*["ua" if c == "?" else c for c in shape])):
                cost = sum({"D": 3, "K": 0, "R": 2}[e] + (e != "D" and t[2]) for e, t in zip(edits, turns)) + 2 * sum(inserts)
                found.append((cost, letters))
    return min(found)


def test_audit_is_the_cheapest_and_first_in_order():
    draw = random.Random(5)
    for _ in range(150):
        turns = [(draw.choice("suuaax"), draw.random() < 0.2, draw.random() < 0.2) for _ in range(draw.randrange(5))]
        audit = Audit()
        for turn in turns:
            audit.read(*turn)
        assert audit.result() == cheapest(turns), turns


def plain_audit(turns: list[tuple[str, bool, bool]]) -> tuple[int, str]:
    """The same search over whole strings instead of linked lists."""
    def inserted(best):
        for _ in range(3):
            for state, (cost, edits) in list(best.items()):
                target = "a" if state == "u" else "u"
                best[target] = min(best.get(target, (9e9, "")), (cost + 2, edits + "I"))
        return best
    best = {"": (0, "")}
    for initial, must_go, truncated in turns:
        after = {}
        for state, (cost, edits) in inserted(best).items():
            moves = [(state, cost + 3, "D")]
            if not must_go:
                moves += [(r, cost + truncated, "K") for r in LEGAL[state] if r == initial]
                moves += [(r, cost + truncated + 2, "R") for r in LEGAL[state] if r != "s"]
            for target, total, letter in moves:
                after[target] = min(after.get(target, (9e9, "")), (total, edits + letter))
        best = after
    return min(held for state, held in inserted(best).items() if state in ("", "a"))


def test_long_conversations_settle_without_changing_the_audit():
    draw = random.Random(7)
    turns = [(draw.choice("ua"), draw.random() < 0.1, draw.random() < 0.1) for _ in range(3500)]
    audit = Audit()
    for turn in turns:
        audit.read(*turn)
    assert len(audit.settled) == 3
    assert audit.result() == plain_audit(turns)


def test_equal_hashes_of_different_edits_are_told_apart(monkeypatch):
    monkeypatch.setattr(conversation_repair, "PRIME", 1)  # every list has the hash 0
    draw = random.Random(9)
    turns = [(draw.choice("sua"), draw.random() < 0.2, draw.random() < 0.2) for _ in range(60)]
    audit = Audit()
    for turn in turns:
        audit.read(*turn)
    assert audit.result() == plain_audit(turns)


#: Chat turns made up for the tests.
TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hello!"), (1, 2, "assistant", "Hello."),
    (2, 0, "user", "Why?"), (2, 0, "user", "Why?"), (2, 3, "user", "  \n"), (2, 5, "assistant", "Because of"),
    (3, None, "user", "Is it late?"), (3, None, None, None), (3, 1, "tool", "Ten."),
    (None, 1, "assistant", "Nobody asked."),
    (5, None, None, None),
]


def test_faults_edits_and_repaired_turns(spark):
    turns = spark.createDataFrame(TURNS, SCHEMA).selectExpr("*", "'x' as audit", "0 as position")
    audits = conversation_repair.audit_conversations(turns)
    found = {r[0]: tuple(r)[1:] for r in audits.collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (3, 1, 1, 1, 2, 7, "KDDK"),
        3: (0, 1, 0, 0, 2, 5, "DKR"),
        None: (0, 0, 0, 0, 0, 2, "IK"),
        5: (0, 1, 0, 0, 0, 3, "D"),
    }
    repaired = conversation_repair.repair_conversations(turns, audits).collect()
    lines = {key: [f"{r['role']}:{r['text']}" for r in sorted(rows, key=lambda r: r["position"])]
             for key, rows in itertools.groupby(sorted(repaired, key=lambda r: r["conv_id"] or 0), lambda r: r["conv_id"])}
    assert lines == {1: ["system:Be brief.", "user:Hello!", "assistant:Hello."], 2: ["user:Why?", "assistant:Because of"],
                     3: ["user:Is it late?", "assistant:Ten."], None: ["user:", "assistant:Nobody asked."]}
    ids = spark.createDataFrame([(1,), (5,), (9,), (None,)], "conv_id long")
    report = {r["conv_id"]: r for r in conversation_repair.report_repairs(turns, audits, ids).collect()}
    assert report[1]["repaired_sha256"] == hashlib.sha256("\n".join(lines[1]).encode()).hexdigest()
    assert report[5]["repaired_sha256"] == report[9]["repaired_sha256"] == hashlib.sha256(b"").hexdigest()
    assert (report[9]["audit"], report[9]["cost"], report[None]["audit"]) == ("", 0, "IK")


def test_no_conversations(spark):
    turns = spark.createDataFrame([], SCHEMA)
    audits = conversation_repair.audit_conversations(turns)
    assert audits.count() == 0
    assert conversation_repair.report_repairs(turns, audits, turns).count() == 0
