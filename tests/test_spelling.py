"""Names that are alike but for case and outer white space. All names are made up for the tests."""

from __future__ import annotations

from tallyspark.operators.access import sales_hidden_by_spelling


def test_only_case_and_outer_white_space_are_forgiven(spark):
    names = ["Ann Lee", "ann lee", "\tANN LEE\r\n", " Ann Lee", "Ann  Lee", "Ann Leé", "ANN LEÉ", "Unknown"]
    lines = spark.createDataFrame([("r", "d", name, "s", kg) for name in names for kg in (1000, None)], "rgm string, dsm string, asm string, so string, kg int")
    lines = lines.selectExpr("rgm", "dsm", "asm", "so", "cast(kg as decimal(24,6)) as qty_kg")
    users = spark.createDataFrame([
        ("one", "ASM", ["Ann Lee"]), ("several", "ASM", ["ann lee", " Ann Lee", None]), ("accent", "ASM", ["ann leé"]),
        ("other level", "SO", ["ann lee"]), ("admin", "ADMIN", ["ann lee"]), ("none", "ASM", None), ("empty", "ASM", []),
    ], "username string, role string, grants array<string>")
    got = {(r.username, r.data_value): (r.grant_value, r.lines, r.tonnes) for r in sales_hidden_by_spelling(lines, users).collect()}
    assert got == {
        **{("one", n): ("Ann Lee", 2, 1.0) for n in ("ann lee", "\tANN LEE\r\n", " Ann Lee")},
        **{("several", n): (" Ann Lee", 2, 1.0) for n in ("Ann Lee", "\tANN LEE\r\n")},
        **{("accent", n): ("ann leé", 2, 1.0) for n in ("Ann Leé", "ANN LEÉ")},
    }
