"""Small tables, made up for the tests, with results worked out in plain Python."""

import math
import statistics

from churnlift.operators import cleaning, features, uplift_metrics


def test_codes_take_their_commonest_spelling(spark):
    codes = ["E11.9"] * 3 + ["e11.9", "E119", " E11.9", "E11 .9", "i10", "I10", ".", " ", "é1", "É1"]
    claims = spark.createDataFrame([(i, c, "2025-01-01") for i, c in enumerate(codes)],
                                   "member_id bigint, icd_code string, diagnosis_date string")
    repaired = cleaning.repair_codes(claims)
    got = {r["member_id"]: (r["raw_code"], r["icd_code"]) for r in repaired.collect()}
    assert got == dict(enumerate(zip(codes, ["E11.9"] * 7 + ["I10", "I10", ".", " ", "é1", "É1"], strict=True)))
    again = cleaning.repair_codes(repaired.drop("raw_code"))
    assert again.where("raw_code != icd_code").isEmpty()


def test_arm_balance(spark):
    rows = [(1, 1.0, 5, None), (1, 3.0, 5, None), (1, None, 5, 1), (0, 2.0, 5, None), (0, 7.0, 5, 4), (0, 9.0, 5, 6)]
    matrix = spark.createDataFrame(rows, "outreach int, a double, b int, c int")
    got = {r["feature"]: tuple(r)[1:] for r in features.arm_balance(matrix, ("a", "b", "c")).collect()}
    spread = math.sqrt((statistics.variance([1, 3]) + statistics.variance([2, 7, 9])) / 2)
    assert got["a"][:4] == (2, 3, 2.0, 6.0) and math.isclose(got["a"][4], -4 / spread)
    assert got["b"] == (3, 3, 5.0, 5.0, None)
    assert got["c"] == (1, 2, 1.0, 5.0, None)
    empty = features.arm_balance(matrix.limit(0), ("a",)).first()
    assert tuple(empty) == ("a", 0, 0, None, None, None)


def test_uplift_by_decile(spark):
    rows = [("train", i, i % 2, int(i % 3 == 0), (i * 7 % 23) / 23) for i in range(23)] + [("test", 1, 1, 0, 0.5), ("test", 1, 1, 1, 0.5)]
    scored = spark.createDataFrame(rows, "split string, member_id bigint, outreach int, churn int, te double")
    got = {(r["split"], r["decile"]): tuple(r)[2:] for r in uplift_metrics.uplift_by_decile(scored, n_buckets=4).collect()}
    expected = {}
    for split in ("train", "test"):
        ordered = sorted((r for r in rows if r[0] == split), key=lambda r: (-r[4], r[1]))
        for at, row in enumerate(ordered, 1):
            expected.setdefault((split, math.ceil(10 * at / len(ordered))), []).append(row)
    assert set(got) == set(expected) and {d for s, d in got if s == "test"} == {5, 10}
    for key, members in expected.items():
        arms = [[1 - r[3] for r in members if r[2] == arm] for arm in (1, 0)]
        assert got[key][:3] == (len(members), len(arms[0]), len(arms[1]))
        assert math.isclose(got[key][3], statistics.mean(r[4] for r in members))
        if key[0] == "train":
            observed = statistics.mean(arms[0]) - statistics.mean(arms[1]) if all(arms) else None
            assert got[key][4] == observed or math.isclose(got[key][4], observed)
        else:
            assert got[key][4] is None
