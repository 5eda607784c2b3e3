from pyspark.sql import functions as F

from gatehouse.plans import models
from gatehouse.sources.tables import visit_log
from gatehouse.sources.visit_files import type_visits


def _auc(pairs):
    pos = [p for p, y in pairs if y == 1]
    neg = [p for p, y in pairs if y == 0]
    wins = 0.0
    for p in pos:
        for q in neg:
            wins += 1.0 if p > q else 0.5 if p == q else 0.0
    return wins / (len(pos) * len(neg))


def test_no_show_model_beats_chance_on_held_out_months(spark, sf001):
    scored = models.no_show_model_job(spark, sf001)
    typed = type_visits(visit_log(spark, sf001))
    labels = typed.select("uin", "first_name", "last_name", "middle_initial", "appt_start", F.col("toa").isNull().cast("int").alias("y"))
    rows = scored.collect()
    assert rows and all(0.0 <= r["p_no_show"] <= 1.0 for r in rows)
    months = {r["appt_start"].strftime("%Y-%m") for r in rows}
    assert months <= {"2031-04", "2031-05", "2031-06"}
    n_scored = typed.where(F.col("appt_start") >= F.lit("2031-04-01 00:00:00").cast("timestamp_ntz")).where(
        F.col("appt_start") < F.lit("2031-07-01 00:00:00").cast("timestamp_ntz")
    ).count()
    assert len(rows) == n_scored
    joined = scored.withColumn("__i", F.monotonically_increasing_id())
    pairs = [(r["p_no_show"], r["y"]) for r in joined.join(labels.dropDuplicates(["uin", "first_name", "last_name", "middle_initial", "appt_start"]),
             ["uin", "first_name", "last_name", "middle_initial", "appt_start"], "left").select("p_no_show", "y").collect() if r["y"] is not None]
    assert _auc(pairs) >= 0.6


def test_anomaly_flags_on_made_up_rows(spark):
    # Made-up visit rows for the test.
    cols = list(models.VISITOR_KEYS) + ["uin", "source_file", "badge_number", "toa", "tod", "appt_start", "appt_end", "appt_cancel",
                                        "appt_made", "last_entry", "total_people", "visitee_last_name", "visitee_first_name"]
    rows = [
        ("ANN", "LEE", "A", "U1", "f", None, "Jul  4 2030  9:05AM", "Jul  4 2030  8:00AM", "7/4/2030 9:00", "7/4/2030 10:00", None, None, None, "1", "POTUS", None),
        ("BOB", "RAY", "B", "U2", "f", None, "Jul  4 2030  2:05PM", "Jul  4 2030  3:00PM", "7/4/2030 9:00", "7/4/2030 8:00", None, None, None, "0", "POTUS", None),
    ]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))
    scans = spark.createDataFrame([], "scan_id bigint, badge_number string, post string, direction string, scanned_at timestamp_ntz, received_at timestamp_ntz, device string")
    got = {(r["uin"], r["flag"]) for r in models.visit_anomaly_flags(df, scans).collect()}
    assert ("U1", "departure_not_after_arrival") in got
    assert ("U2", "booked_end_before_start") in got
    assert ("U2", "party_size_zero") in got
    assert ("U2", "arrival_far_from_booking") in got
    assert ("U1", "arrival_far_from_booking") not in got


def test_anomaly_rules_spare_usual_rows(spark):
    # Made-up visit rows and scans for the test: only U3 and U4 look wrong.
    cols = [*models.VISITOR_KEYS, "uin", "source_file", "badge_number", "toa", "tod", "appt_start", "appt_end", "appt_cancel",
            "appt_made", "last_entry", "total_people", "visitee_last_name", "visitee_first_name"]
    came, start, end = "Jul  4 2030  9:05AM", "7/4/2030 9:00", "7/4/2030 10:00"
    rest = (None, None, None)
    rows = [
        ("CAT", "FOX", None, "U3", "f", "111", came, "Jul  6 2030  9:10AM", start, "7/14/2030 9:00", *rest, "300", "POTUS", None),
        ("DAN", "KAY", None, "U4", "f", "222", came, None, start, end, *rest, "1", "POTUS", None),
        ("EVE", "KAY", None, "U4", "f", None, None, None, start, end, *rest, "1", "POTUS", None),
        ("FAY", "ORR", None, "U5", "f", "333", came, None, start, end, *rest, "2", "POTUS", None),
    ]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))
    read = [(1, "111", "OUT", "17:00"), (2, "333", "IN", "09:06"), (3, "333", "OUT", "17:00")]
    scans = spark.createDataFrame(read, "scan_id bigint, badge_number string, direction string, at string").selectExpr(
        "scan_id", "badge_number", "'NW1' AS post", "direction", "CAST(concat('2030-07-04 ', at) AS timestamp_ntz) AS scanned_at",
        "CAST(concat('2030-07-04 ', at) AS timestamp_ntz) AS received_at", "'T1' AS device",
    )
    got = sorted((r["uin"], r["flag"]) for r in models.visit_anomaly_flags(df, scans).collect())
    assert got == [
        ("U3", "booked_over_a_week"),
        ("U3", "exit_scan_without_entry_scan"),
        ("U3", "on_site_over_a_day"),
        ("U3", "party_size_over_limit"),
        ("U4", "more_listed_than_party_size"),
        ("U4", "more_listed_than_party_size"),
    ]


def test_entity_resolution_merges_variants(spark):
    # Made-up spellings of two people for the test.
    cols = ["first_name", "last_name", "middle_initial", "uin", "badge_number"]
    rows = [
        ("José", "DOE", "A", "U1", "111"),
        ("JOSÉ ", "doe", "A", "U2", None),
        ("JOSE", "DOE", "A", "U3", "111"),
        ("MAX", "POE", None, "U4", "222"),
    ]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))
    scans = spark.createDataFrame([(1, "111", "NW1", "IN", None, None, "T1")], "scan_id bigint, badge_number string, post string, direction string, scanned_at timestamp_ntz, received_at timestamp_ntz, device string")
    got = {(r["first_name"], r["last_name"]): r for r in models.visitor_entity_resolution(df, scans).collect()}
    assert got[("José", "DOE")]["entity"] == got[("JOSÉ ", "doe")]["entity"] == got[("JOSE", "DOE")]["entity"]
    assert got[("José", "DOE")]["variants"] == 3 and got[("José", "DOE")]["appointments"] == 3
    assert got[("José", "DOE")]["scans"] == 1
    assert got[("MAX", "POE")]["entity"] != got[("JOSE", "DOE")]["entity"]


def test_rows_meet_their_appointment_with_features_only(spark, sf0001):
    features = models.booking_features(type_visits(visit_log(spark, sf0001)))
    assert set(features.columns) == {*models.BOOKED, *models.CATEGORICAL, *models.NUMERIC, "month", "label"}
