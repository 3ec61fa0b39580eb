"""Hand-worked suppression cases: one account per situation, each rule alone and together."""

from __future__ import annotations

import datetime as dt

from ringlist.operators import suppression
from ringlist.operators.keys import with_contact_key

AS_OF = dt.date(2024, 1, 30)
NO_ANSWER, CANNOT_CONTACT, ANSWERED_BUSY = "ไม่รับสาย", "ติดต่อไม่ได้", "รับสายไม่สะดวกคุย"


def run(spark, history_rows, blacklist_rows=(), redeemed=(), toggles=suppression.Toggles()):
    # Made-up accounts, one per situation; all on source pc.
    accounts = spark.createDataFrame(
        [(i, f"u{i}", f"08{i:08d}", "pc") for i in range(1, 10)] + [(10, None, "0800000010", "pc")],
        "row_id long, username string, phone string, source_key string")
    keyed = with_contact_key(accounts, None, "source_key")
    hist = spark.createDataFrame(list(history_rows), "username string, phone string, source string, assign_date date, "
                                                     "answer_status string, result string")
    bl = spark.createDataFrame(list(blacklist_rows) or [("x", "x", "x")], "username string, phone string, source_key string")
    flags = suppression.contact_flags(with_contact_key(hist, None, "source"), AS_OF, with_contact_key(bl, None, "source_key"))
    red = spark.createDataFrame([(u,) for u in redeemed] or [("nobody",)], "username string")
    kept = suppression.suppress(keyed, flags, red, toggles)
    return {r.row_id for r in kept.collect()}


def day(d):
    return dt.date(2024, 1, d)


def test_each_situation(spark):
    hist = [
        ("u2", "0800000002", "pc", day(3), NO_ANSWER, None),
        ("u3", "800000003", "pc", day(3), NO_ANSWER, None),     # phone without its trunk zero still matches
        ("u3", "080-000-0003", "pc", day(9), CANNOT_CONTACT, None),
        ("u4", "0800000004", "pc", day(5), ANSWERED_BUSY, None),
        ("u5", "0800000005", "pc", day(5), "รับสาย", None),
        ("u6", "0800000006", "pc", day(5), None, "ไม่สนใจ"),
        ("u7", "0800000007", "pc", dt.date(2023, 11, 5), None, "เบอร์เสีย"),
        ("u8", "0800000008", "pc", day(30), "รับสาย", None),    # today: not history yet
        ("u9", "0800000009", "pc", dt.date(2023, 12, 20), "รับสาย", None),  # last month
    ]
    blacklist = [("u1", "0800000001", "mobile"), ("x", "0800000010", "pc")]
    kept = run(spark, hist, blacklist, redeemed=["U4"])
    assert kept == {1, 2, 4, 8, 9, 10}


def test_blacklist_needs_all_three_parts_null_equal_null(spark):
    kept = run(spark, [], [(None, "0800000010", "pc"), ("u1", "0800000001", "pc")])
    assert 10 not in kept and 1 not in kept and 2 in kept


def test_redeemed_on_any_source(spark):
    assert 4 not in run(spark, [], redeemed=["u4"])


def test_disabled_rules_drop_nothing(spark):
    hist = [("u5", "0800000005", "pc", day(5), "รับสาย", None), ("u7", "0800000007", "pc", day(5), None, "เบอร์เสีย")]
    off = suppression.Toggles(drop_answered_this_month=False, drop_invalid_number=False, drop_redeemed_today=False)
    assert run(spark, hist, redeemed=["u3"], toggles=off) == set(range(1, 11))


def test_unreachable_threshold(spark):
    hist = [("u2", "0800000002", "pc", day(3), NO_ANSWER, None)] * 3
    assert 2 in run(spark, hist, toggles=suppression.Toggles(unreachable_min_count=4))
    assert 2 not in run(spark, hist, toggles=suppression.Toggles(unreachable_min_count=3))
    assert suppression.clamp_unreachable_min(0) == 1 and suppression.clamp_unreachable_min(50) == 10
