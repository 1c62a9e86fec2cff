"""Ingest with quarantine on hand-built lines: every input line is a row, a reject or dropped."""

from __future__ import annotations

import os
import re

from pyspark.sql import functions as F

from sparkwright.plans import  credit
from sparkwright.session import output_path
from tests.conftest import data_root

HEADER = ",".join(f.upper() for f in credit.CARD_FIELDS)
GOOD = "1000000001,50000,M,2,1,25,-1,0,2,0,0,-2,100,200,300,400,500,600,10,20,30,40,50,60,1"


def card_lines(spark):
    # Lines made up for the test: a header, junk, a quoted valid line, short and bad lines.
    lines = [
        (1, "cards_2025_01.csv", HEADER),
        (2, "cards_2025_01.csv", GOOD),
        (3, "cards_2025_01.csv", '"1000000002",60000,"F",1,2,35,0,0,0,0,0,0,1,1,1,1,1,1,0,0,0,0,0,0,0'),
        (4, "cards_2025_01.csv", "aaaaaa" * 20),
        (5, "cards_2025_01.csv", ""),
        (6, "cards_2025_01.csv", ",,,,"),
        (7, "cards_2025_01.csv", GOOD.replace(",M,", ",X,")),
        (8, "cards_2025_01.csv", GOOD.replace(",25,", ",?,")),
        (9, "cards_2025_01.csv", " ," + GOOD.split(",", 1)[1]),
        (10, "cards_2025_01.csv", GOOD),
    ]
    return spark.createDataFrame(lines, "line_id bigint, batch_name string, line string")


def test_parsing_is_compiled(spark, capsys):
    """The virtual machine only interprets methods of more than 8,000 bytes."""
    credit.classify_card_lines(card_lines(spark)).explain("codegen")
    sizes = [int(x) for x in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000


def test_classification_reasons(spark):
    got = {r["line_id"]: r["reason"] for r in credit.classify_card_lines(card_lines(spark)).collect()}
    assert got == {
        2: None, 3: None, 5: "field_count", 6: "field_count", 7: "bad_sex",
        8: "not_numeric:age", 9: "empty_custid", 10: None,
    }


def test_quoted_line_is_typed(spark):
    row = credit.credit_rows(card_lines(spark)).where(F.col("line_id") == 3).collect()[0]
    assert row["custid"] == "1000000002" and row["sex"] == "F" and row["age"] == 35.0


def test_landing_counts_add_up(spark):
    lines = card_lines(spark)
    landed = credit.land_credit_rows(spark, lines, output_path(spark, "test", "card_ingest"))
    c = landed.counts
    assert c == {"read": 10, "dropped": 2, "rejected": 5, "accepted": 3}
    assert landed.rows(spark).count() == 3 and landed.quarantine(spark).count() == 5
    again = credit.land_credit_rows(spark, lines, output_path(spark, "test", "card_ingest"))
    assert again.rows(spark).count() == 3, "a rerun replaces the landed rows"


def test_features_follow_the_rules(spark):
    rows = credit.credit_rows(card_lines(spark)).where(F.col("line_id") == 2)
    abs_rules = credit.credit_features_from_rows(rows).collect()[0]
    clamped = credit.credit_features_from_rows(rows, clamped=True).collect()[0]
    assert abs_rules["sex"] == 1.0
    assert abs_rules["age"] == 20.0 and clamped["age"] == 30.0
    # |-1|+0+2+0+0+|-2| = 5 -> 5/6 rounds to 1; clamped 2/6 rounds to 0.
    assert abs_rules["avg_pay_dur"] == 1.0 and clamped["avg_pay_dur"] == 0.0
    assert abs_rules["avg_bill_amt"] == 350.0 and abs_rules["avg_pay_amt"] == 35.0
    # 35 / 351 * 100 / 25 = 0.3988... -> 0 buckets.
    assert abs_rules["per_paid"] == 0.0


def test_per_paid_is_null_when_divisor_is_zero(spark):
    line = GOOD.replace("100,200,300,400,500,600", "-1,-1,-1,-1,-1,-1")
    rows = credit.credit_rows(spark.createDataFrame([(1, "b", line)], "line_id bigint, batch_name string, line string"))
    assert credit.credit_features_from_rows(rows).collect()[0]["per_paid"] is None


def test_decode_drops_unlisted_codes(spark):
    lines = spark.createDataFrame(
        [(1, "b", GOOD), (2, "b", GOOD.replace(",M,2,1,", ",M,5,1,")), (3, "b", GOOD.replace(",M,2,1,", ",M,2,0,"))],
        "line_id bigint, batch_name string, line string",
    )
    decoded = credit.decode_codes(spark, credit.credit_features_from_rows(credit.credit_rows(lines))).collect()
    assert [(r["line_id"], r["sex_name"], r["ed_str"], r["marr_desc"]) for r in decoded] == [
        (1, "Male", "University", "Single")
    ]
    kept = credit.decode_codes(spark, credit.credit_features_from_rows(credit.credit_rows(lines)), keep_unlisted=True)
    assert sorted((r["line_id"], r["ed_str"], r["marr_desc"]) for r in kept.collect()) == [
        (1, "University", "Single"), (2, None, "Single"), (3, "University", None)
    ]


def test_split_is_stable_per_customer(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    split = credit.credit_split(spark, data_dir)
    per_customer = split.groupBy("custid").agg(F.countDistinct("part").alias("k"))
    assert per_customer.where("k > 1").count() == 0
    share = split.agg(F.avg((F.col("part") == "train").cast("double"))).collect()[0][0]
    assert 0.6 < share < 0.8


def test_line_pattern_agrees_with_field_rules(spark):
    # Lines made up for the test, each bending one rule.
    base = GOOD.split(",")
    variants = [GOOD, GOOD + ",", " " + GOOD, GOOD.replace(",M,", ", M ,"), GOOD.replace(",M,", ",m,"),
                GOOD.replace(",25,", ",25.,"), GOOD.replace(",25,", ",.5,"), GOOD.replace(",25,", ",+2e1,"),
                GOOD.replace(",25,", ",2 5,"), GOOD.replace(",25,", ",\t25,"), GOOD + "\r", "\t" + GOOD[10:],
                "   ," + ",".join(base[1:]), ",".join(base[:-1]), GOOD.replace(",25,", ",1d,"),
                GOOD.replace(",25,", ",NaN,"), GOOD.replace(",25,", ",,")]
    lines = spark.createDataFrame([(i, "b", v) for i, v in enumerate(variants)], "line_id bigint, batch_name string, line string")
    cls = credit.classify_card_lines(lines)
    fields = F.split(F.translate("line", '"', ""), ",", -1)
    rule_ok = F.size(fields) == 25
    for i, name in enumerate(credit.CARD_FIELDS):
        t = F.trim(F.get(fields, i))
        if name == "custid":
            rule_ok = rule_ok & (t != "")
        elif name == "sex":
            rule_ok = rule_ok & t.isin(credit.VALID_SEX)
        else:
            rule_ok = rule_ok & F.coalesce(t.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"), F.lit(False))
    got = {r["line_id"]: (r["reason"] is None) for r in cls.collect()}
    want = {r["line_id"]: r["ok"] for r in lines.select("line_id", rule_ok.alias("ok")).collect()}
    assert got == want
    assert sum(want.values()) >= 6


def test_empty_input_lands_as_zero_rows(spark):
    empty = spark.createDataFrame([], "line_id bigint, batch_name string, line string")
    landed = credit.land_credit_rows(spark, empty, output_path(spark, "test", "empty_card"))
    assert landed.counts == {"read": 0, "dropped": 0, "rejected": 0, "accepted": 0}
    assert landed.rows(spark).count() == 0 and landed.quarantine(spark).count() == 0
