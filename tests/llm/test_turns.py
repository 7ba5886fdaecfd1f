import hashlib
import itertools
import random
import re

from pyspark.sql import functions as F

from fleetlens.llm import turns

LEGAL = re.compile("(s?(ua)+)?")


def all_edits(rows):
    """Every audit of ``rows`` with its cost, for small conversations."""
    gaps = ["", "u", "a", "ua", "au"]
    options = []
    for role, must_go, truncated in rows:
        own = [("D", 2, "")] + ([] if must_go else [
            ("K", 5 * truncated, role[0]), ("R", 1 + 5 * truncated, "u"), ("R", 1 + 5 * truncated, "a")])
        options += [[("I" * len(g), 5 * len(g), g) for g in gaps], own]
    options.append([("I" * len(g), 5 * len(g), g) for g in gaps])
    for picked in itertools.product(*options):
        if LEGAL.fullmatch("".join(p[2] for p in picked)):
            yield sum(p[1] for p in picked), "".join(p[0] for p in picked), "".join(p[2] for p in picked)


def repair(rows):
    audit, roles = [], []
    work = turns.Repair(lambda edit, role, text: (audit.append(edit), roles.append((role or "")[:1])))
    for role, must_go, truncated in rows:
        work.add(role, "", must_go, truncated)
    return work.finish(), "".join(audit), "".join(roles)


def test_edits_are_the_cheapest_and_first():
    draw = random.Random(2)
    for _ in range(400):
        rows = [(draw.choice(["user", "assistant", "system", "tool"]), draw.random() < .2, draw.random() < .3)
                for _ in range(draw.randrange(4))]
        assert repair(rows) == min(all_edits(rows)), rows


def test_edits_of_longer_conversations_equal_a_plain_search():
    draw = random.Random(4)
    for _ in range(300):
        rows = [(draw.choice(["user", "assistant", "user", "assistant", "system"]), draw.random() < .2, draw.random() < .2)
                for _ in range(draw.randrange(40))]
        ways = {"": (0, "", "")}  # by the last role
        step = lambda options: {k: min(o for o in options if o[2][-1:] == k) for k in {o[2][-1:] for o in options}}
        fits = lambda roles: re.fullmatch("(s?(ua)*u?)?", roles)
        insert = lambda ways: step([(c + 5 * len(g), a + "I" * len(g), r + g) for c, a, r in ways.values()
                                    for g in ("", "u", "a", "ua", "au") if fits(r + g)])
        ways = insert(ways)
        for role, must_go, truncated in rows:
            ways = insert(step([(c + more, a + edit, r + left) for c, a, r in ways.values() for edit, more, left in (
                ("D", 2, ""), ("K", 5 * truncated, role[0]), ("R", 1 + 5 * truncated, "u"), ("R", 1 + 5 * truncated, "a"))
                if edit == "D" or not must_go and fits(r + left)]))
        assert repair(rows) == min(w for w in ways.values() if LEGAL.fullmatch(w[2])), rows


def test_certain_edits_are_handed_out_early():
    audit = []
    work = turns.Repair(lambda edit, role, text: audit.append(edit))
    for k in range(20_000):
        work.add(("user", "assistant")[k % 2], str(k), False, k % 7 == 0)
        assert len(work.undecided) < 20
    work.finish()
    assert len(audit) >= 20_000


def test_report_and_turns_of_odd_conversations(spark):
    # made-up turns with every kind of damage
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Why?"), (1, 3, "assistant", "Because."),
            (2, None, "user", "Hi."), (2, 5, "user", "Hi."), (2, 6, "assistant", " \t"), (2, 7, "assistant", "Hello"),
            (3, 1, None, None), (None, 1, "user", "x."), (None, 2, "assistant", "y.")]
    data = spark.createDataFrame(rows, "conv_id BIGINT, turn BIGINT, role STRING, text STRING").withColumns(
        {"repeated": F.lit("own"), "place": F.lit(0)})
    listed = spark.createDataFrame([(1,), (1,), (4,), (3,), (2,), (None,)], "conv_id BIGINT")
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert {tuple(r) for r in turns.repair_report(data, listed).collect()} == {
        (1, 1, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.\nuser:Why?\nassistant:Because.")),
        (2, 0, 1, 1, 1, 2, 8, "DDDD", digest("")),
        (3, 0, 1, 0, 0, 0, 2, "D", digest("")),
        (4, 0, 0, 0, 0, 0, 0, "", digest("")),
        (None, 0, 0, 0, 0, 0, 0, "KK", digest("user:x.\nassistant:y."))}
    left = turns.repaired_turns(data).where("conv_id = 1 OR conv_id = 3").orderBy("conv_id", "place").collect()
    assert [tuple(r) for r in left] == [(1, 0, "K", "system", "Be kind."), (1, 1, "K", "user", "Why?"),
                                        (1, 2, "K", "assistant", "Because."), (3, 0, "D", None, None)]
    assert turns.repair_report(data.where("false")).count() == 0
