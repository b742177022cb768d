"""Detector output parsing and questionnaire decoding."""

from __future__ import annotations

import datetime as dt

from mise.plans.detections import parse, top_per_image
from mise.plans.profiles import decode_submissions, latest_profiles
from tests.fixtures import table

T0, T1 = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)
HEAD = "layer  filters\nLoading weights...Done!\ndata/1.jpg: Predicted in 12.5 milli-seconds.\n"


def test_top_detection_of_latest_run(spark):
    logs = table(spark, "detector_logs", [
        (1, T0, HEAD + "Tomato: 92%\nCarrot: 28%\n"),
        (2, T0, HEAD + "Cheese: 50%\nEgg: 50%\n"),
        (2, T1, HEAD + "Egg: 70%\nCheese: 70%\n"),
        (3, T0, HEAD + "Egg: 90%\nTomato: 10%\n"),
        (4, T0, "error: no marker\nTomato: 99%\n"),
        (5, T0, HEAD + "noise line\n: 5%\nCucumber:81%\n"),
        (6, T0, HEAD + "Tomato: 40%\n"), (6, T1, ""),
    ])
    got = {r.image_id: (r.label, r.confidence, r.ingredient)
           for r in top_per_image(parse(logs), logs).collect()}
    assert got == {1: ("Tomato", 92, "番茄"), 5: ("Cucumber", 81, "黃瓜")}
    positions = {(r.image_id, r.position): r.label for r in parse(logs).collect()}
    assert positions[(5, 1)] == "Cucumber"


def test_profiles_decode_and_latest_wins(spark):
    # Questionnaire submissions made up for the test, with malformed lists.
    forms = table(spark, "profiles", [
        ("u", " Amy ", "female", "A1", "H2", "W3", "E7", "['stand']", "['60', '61']", "2026-01-01", T0),
        ("u", "Amy", "female", "A1", "H2", "W3", "E1", "[]", "['62']", "2026-01-02", T1),
        ("v", "  ", "x", "A9", "H2", "W3", "E1", "['sit'", "[]", "bad", T0),
        ("w", None, None, None, None, None, None, "[]", "None", "2026-01-02", T0),
        ("x", "Bo", "male", "A0", "H0", "W0", "E0", "[]", "[]", "2026-13-40", T1),
    ])
    good, bad = decode_submissions(forms)
    assert sorted(r.user_id for r in bad.collect()) == ["v", "w"]
    prof = {r.user_id: r for r in latest_profiles(good).collect()}
    assert prof["u"].style == ["62"] and prof["u"].job == []
    assert prof["x"].submitted_on is None and prof["x"].style == []
    first = {r.user_id: r for r in good.collect() if r.submitted_at == T0}
    assert first["u"].user_name == "Amy" and first["u"].exercise is None


def test_tied_submissions_give_one_profile_in_any_order(spark):
    from mise.plans.profiles import PROFILE_COLUMNS, latest_profiles

    types = {"job": "array<string>", "style": "array<string>", "submitted_on": "date", "submitted_at": "timestamp"}
    schema = ", ".join(f"{c} {types.get(c, 'string')}" for c in PROFILE_COLUMNS)
    rows = [("u", None, None, "A1", "H1", "W1", "E1", ["stand"], [style], None, None) for style in ("60", "61")]
    got = [latest_profiles(spark.createDataFrame(r, schema).coalesce(1)).first().style for r in (rows, rows[::-1])]
    assert got == [["61"], ["61"]]
