"""Golden dataset: a synthetic month with two days of data and a hand-calculated report."""

from tests.builders import make_factor, make_reading


def _make_reading(serial, meter_code, flow, first_hour, last_hour):
    return make_reading(serial, meter_code, flow, [first_hour, *[0.0] * 22, last_hour])


FACTORS = [
    make_factor("0501", "FrtA", 1.25),
    make_factor("0501", "FrtB", 2.0),
    make_factor("0501", "FrtC", 2.0),
    make_factor("0501", "FrtD", 2.0),
    make_factor("0501", "FrtG", 1.0),
    make_factor("0501", "FrtG", 1.0),
    make_factor("0501", "FrtH", 1.0),
    make_factor("0501", "FrtK", 2.0),
    make_factor("0501", "FrtN", None),
    make_factor("0501", "FrtZ", 0.0),
    make_factor("0502", "FrtA", 2.0),
    make_factor("0502", "FrtD", 2.0),
    make_factor("0502", "FrtE", 4.0),
    make_factor("0502", "FrtG", 2.0),
    make_factor("0502", "FRTH", 1.0),
]

READINGS = [
    _make_reading("0501", "FrtA", "I", 10.0, 30.0),
    _make_reading("0501", "FrtB", "I", 8.0, None),
    _make_reading("0501", "FrtB", "I", 8.0, None),
    _make_reading("0501", "FrtC", "OA", 5.0, 5.0),
    _make_reading("0501", "FrtD", "E", 4.0, 4.0),
    _make_reading("0501", "FrtE", "I", 4.0, 12.0),
    _make_reading("0501", "FrtG", "I", 4.0, 4.0),
    _make_reading("0501", "FrtH", "I", 3.0, 3.0),
    _make_reading("0501", "FrtK", None, 1.0, 1.0),
    _make_reading("0501", "FrtK", "OA", 6.0, 6.0),
    _make_reading("0501", "FrtM", "I", 7.0, 0.0),
    _make_reading("0501", "FrtN", "I", 9.0, 0.0),
    _make_reading("0501", "FrtZ", "I", 1.0, 0.0),
    _make_reading("0502", "FRTA", "I", 20.0, 40.0),
    _make_reading("0502", "FrtD", "OA", 2.0, 2.0),
]

MONTHLY_COLUMNS = ["meter_id", "flow", "energy_stn", "energy_or", "factor_status"]
EXPECTED_MONTHLY_ROWS = [
    (
        "frta",
        "I",
        100.0,
        50.0,
        "ok",
    ),  # the latest factor applies to both days and case variants
    (
        "frtb",
        "I",
        16.0,
        8.0,
        "ok",
    ),  # missing from the latest snapshot; null hour; duplicate row
    ("frtc", "OA", 10.0, 10.0, "exempt"),  # all readings have the embedded (OA) flow
    ("frtd", "E", 8.0, 4.0, "ok"),
    (
        "frtd",
        "OA",
        4.0,
        2.0,
        "ok",
    ),  # the factor also applies to a mixed-flow meter's embedded row
    ("frte", "I", 16.0, 4.0, "ok"),  # the factor is dated after the reading
    ("frtg", "I", 8.0, 4.0, "ok"),  # duplicate factor rows count once
    ("frth", "I", 6.0, 3.0, "ambiguous"),  # the factors of two case variants are summed
    (
        "frtk",
        "OA",
        12.0,
        6.0,
        "ok",
    ),  # a null-flow row makes the meter eligible but is then dropped
    ("frtm", "I", 7.0, None, "missing"),
    ("frtn", "I", 9.0, None, "invalid"),
    ("frtz", "I", 1.0, None, "invalid"),
]
