"""Small edge-case tables covering nulls, ties, duplicates, hot keys and boundary values.

All data is synthetic, and the malformed JSON and CSV is intentional.
"""

import json
import random
from datetime import UTC, datetime, timedelta

from tests.support import START, snapshot_name, make_state, write_table
from wakeline.operators.artifacts import SITE_ARTIFACTS
from wakeline.schema import FEATURES, HISTORY_COLUMNS, MEASURES, STATE_COLUMNS

HOT_AIRCRAFT = "d00d00"
NOON = datetime(2025, 3, 11, 12, tzinfo=UTC)

_ADDRESSES = [f"a{i:05x}" for i in range(25)]
_EDGE_CASE_ADDRESSES = [
    "A00001",
    " a00002\u00a0",
    "\u2003a00003\t",
    "",
    "  ",
    None,
    "012e45",
    "a00004\n",
]
_EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "NA",
    " padded\u3000",
    'say "hi", ok',
    "two\r\nlines",
    "\\N",
    "%0A\\",
]
_EDGE_CASE_TEXTS += ['"', '""', "#1", "Žé€😀", "null", "nul\0byte"]
_BOUNDARY_VALUES = {
    "baro_altitude": [0.0, 149.9, 299.9, 300.0, 1500.0, -30.0],
    "geo_altitude": [0.0, 150.0, 250.0],
    "velocity": [30.0, 170.0, 400.0, 400.5, -1.0, 0.0],
    "vertical_rate": [-6.0, -12.0, 12.0, -20.0, -0.0],
    "true_track": [0.0, 360.0, 409.0],
    "latitude": [42.5, 46.5, 89.9, 95.0, -90.0],
    "longitude": [15.5, 19.8, 180.0, 188.0, -180.0],
}
# (row count, measure shift) per snapshot. Covers sustained drift, tiny snapshots and a very large one.
_SNAPSHOTS = [
    (60, 0),
    (60, 0),
    (50, 3),
    (50, 3),
    (40, 3),
    (45, 6),
    (50, 3),
    (50, 3),
    (50, 3),
]
_SNAPSHOTS += [
    (55, 0),
    (29, 0),
    (30, 3),
    (600, 0),
    (601, 0),
    (1300, 0),
    (1, 0),
    (70, 0),
    (60, 3),
]


def write_edge_case_tables(output_dir):
    rng = random.Random(7)
    states = _states(rng)
    tables = {
        "state_vectors": states,
        "raw_snapshots": _raw_snapshots(states),
        "csv_exports": _csv_exports(rng),
        "stored_predictions": _predictions(rng, states),
        "prediction_requests": _requests(rng),
        "job_runs": _runs(rng),
        "stage_reports": _reports(rng),
        "model_artifacts": _artifacts(rng),
        "stage_changes": _changes(rng),
        "alert_profiles": _profiles(),
        "watch_areas": _areas(),
    }
    for name, rows in tables.items():
        write_table(output_dir, name, rng.sample(rows, len(rows)))
    return str(output_dir)


def _hours_from_noon(hours):
    return NOON + timedelta(hours=hours)


def _states(rng):
    rows = []
    for snapshot_index, (row_count, shift) in enumerate(_SNAPSHOTS):
        for _ in range(row_count):
            row = _random_state(
                rng, 3 * len(rows) + 1, START + 600 * snapshot_index, shift
            )
            if rows and rng.random() < 0.15:
                copied_columns = (
                    STATE_COLUMNS if rng.random() < 0.4 else STATE_COLUMNS[:5]
                )
                row |= {
                    name: value
                    for name, value in rng.choice(rows).items()
                    if name in copied_columns
                }
            rows.append(row | {"source_snapshot": snapshot_name(snapshot_index)})
            if snapshot_index == 1:
                rows[-1] |= {"geo_altitude": None, "snapshot_time": None}
            if snapshot_index in (0, 1):
                rows[-1] |= {"true_track": rng.choice([0.0, 90.0]), "spi": False}
    null_fields = dict.fromkeys([*FEATURES, "origin_country"])
    rows.append(
        make_state(
            20_000, **null_fields, source_snapshot="states_20250311T000003Z-copy.json"
        )
    )
    for i, last_contact in enumerate(
        [-1801, -1800, 0, 0, 1800, 3601, 5400, 5401, 90_000]
    ):
        rows.append(
            make_state(
                30_000 - i, icao24="9a9999", last_contact=last_contact, time_position=i
            )
        )
    rows += [
        make_state(40_000, icao24="abcdef", last_contact=None),
        make_state(40_001, icao24="fedcba"),
    ]
    return rows


def _random_state(rng, state_id, now, shift):
    typical_values = {
        "longitude": 16 + shift + rng.uniform(-2, 2),
        "latitude": 43 + shift + rng.uniform(-2, 2),
        "baro_altitude": rng.uniform(0, 2000) + 2000 * shift,
        "velocity": rng.uniform(0, 200) + 50 * shift,
        "true_track": rng.uniform(0, 90) + 40 * shift,
        "vertical_rate": rng.uniform(-15, 5) + 5 * shift,
        "geo_altitude": rng.uniform(0, 2000) + 2000 * shift,
    }
    row = make_state(
        state_id,
        icao24=rng.choice([HOT_AIRCRAFT] * 17 + _ADDRESSES + _EDGE_CASE_ADDRESSES),
        callsign=rng.choice(_EDGE_CASE_TEXTS),
        origin_country=rng.choice([f"Land {shift}"] * 6 + ["Mu", "mu ", "", "Ž"]),
        last_contact=now - rng.choice([0, 0, 1, 2, 60, 300, rng.randrange(4000)]),
        time_position=now - rng.randrange(40),
        on_ground=rng.random() < 0.15 * (1 + shift),
        sensors=rng.choice([None, [], [1, 2], [2, 1], [7, None]]),
        squawk=rng.choice(["0012", "7700", "", "1e10"]),
        spi=rng.random() < 0.05,
        position_source=rng.choice([0] * 50 + [1, 2] * 30 + [3]),
    )
    for name in MEASURES:
        use_boundary = rng.random() < 0.06
        row[name] = (
            rng.choice(_BOUNDARY_VALUES[name])
            if use_boundary
            else round(typical_values[name], 2)
        )
    return row | {name: None for name in STATE_COLUMNS if rng.random() < 0.03}


def _raw_snapshots(states):
    def make_entry(**overrides):
        return [make_state(1, **overrides)[name] for name in STATE_COLUMNS]

    def make_payload(entries, time=START):
        return json.dumps({"time": time, "states": entries}, indent=2)

    edge_values = [
        None,
        True,
        False,
        0,
        2,
        2.0,
        2.5,
        -0.5,
        2**31,
        2**63,
        1e300,
        [],
        [1, 2],
        {"a": 1},
    ]
    edge_values += [
        "",
        "2",
        "2.0",
        "1e3",
        ".5",
        "NaN",
        "inf",
        "1e999",
        "0x10",
        "1d",
        " Yes\u00a0",
        "no",
    ]
    edge_values += [
        "[1]",
        [1, None],
        [1.5],
        ["1"],
        [2**31],
        [[1]],
        [True],
        "\u2003X Y\t",
        "Žé",
    ]
    mistyped_entries = [[value] * len(STATE_COLUMNS) for value in edge_values]
    revised_entries = [
        [(row | {"velocity": None})[name] for name in STATE_COLUMNS]
        for row in states[::40]
    ]
    valid_payload = make_payload([make_entry()])
    payloads = {
        "states_a.json": make_payload(
            [make_entry(), make_entry()[:14], None, make_entry() + [1, "x"], 5, [], {}]
        ),
        "states_a-copy.json": make_payload(
            [make_entry(velocity=1.0), make_entry(time_position=None)], "17.0"
        ),
        "states_b.json": make_payload(
            [make_entry(last_contact=str(START + 1)), make_entry(time_position=None)]
        ),
        "states_c d+e:%41[1].json": make_payload(mistyped_entries, time=2**62),
        "states_revised.json": make_payload(revised_entries, time=None),
        "states_null.json": make_payload(None),
        "states_none.json": make_payload([]),
        "states_absent.json": " {} ",
        "states_text.json": make_payload("none"),
        "states_object.json": make_payload({}),
        "states_cut.json": valid_payload[:-3],
        "states_trailing.json": valid_payload + " and more",
        "states_twice.json": valid_payload + valid_payload,
        "states_brace.json": valid_payload + "}",
        "states_list.json": f"[{valid_payload}]",
        "states_quotes.json": "{'states': []}",
        "states_scalar.json": "null",
        "states_empty.json": "",
        "states_.json": valid_payload,
        "STATES_X.JSON": valid_payload,
        "states_x.json.tmp": valid_payload,
        "states_x.json\n": valid_payload,
    }
    return [
        {
            "file_name": name,
            "payload": payload,
            "modified_at": _hours_from_noon(-7 * (i % 5)),
        }
        for i, (name, payload) in enumerate(payloads.items())
    ]


def _csv_exports(rng):
    def make_line(columns=HISTORY_COLUMNS, **overrides):
        row = make_state(1) | overrides
        return ",".join(
            "" if row.get(name) is None else str(row[name]) for name in columns
        )

    edge_values = [
        "",
        '""',
        " ",
        "NA",
        "2",
        "2.0",
        "2.5",
        " 1.5e2 ",
        "+3",
        "5.",
        "1e999",
        "inf",
        "NaN",
    ]
    edge_values += [
        '"1,5"',
        '"a ""b"", c"',
        '"7"',
        'mid"quote',
        "12N",
        "1f",
        "3000000000",
        "1e19",
        " yes",
    ]
    edge_values += [
        "TRUE",
        "1",
        "1.0",
        "2025-03-11T01:02:03Z",
        "2025-03-11 01:02:03",
        "2025-03-11",
    ]
    edge_values += [
        "2025-03-11T01:02:03.25-05:30",
        "2025-02-30 01:02:03",
        "2025-03-11T01:02Z",
        "today",
    ]
    header = ",".join(HISTORY_COLUMNS)
    reversed_cols = HISTORY_COLUMNS[::-1]
    files = [
        [header, make_line(), make_line(), ""],
        [
            header,
            *[make_line()] * 99,
            make_line(velocity="fast", origin_country="", position_source="2.0"),
        ],
        [
            header,
            *[make_line()] * 98,
            make_line(velocity=401, position_source=3, on_ground="true"),
        ],
        [
            header,
            *[
                make_line(**dict.fromkeys(HISTORY_COLUMNS, value))
                for value in edge_values
            ],
        ],
        [
            ",".join(reversed_cols),
            make_line(reversed_cols),
            "",
            make_line(reversed_cols[:9]),
            make_line(reversed_cols) + ",x,y",
            " ",
        ],
        [
            '"icao24",extra,latitude,icao24,spi',
            "00e123,x,44.5,second,no",
            '"a,b","c""",-91',
        ],
        [header],
        [""],
    ]
    return [
        {
            "export_id": export_id,
            "exported_at": NOON,
            "content": rng.choice(["\n", "\r\n"]).join(lines),
        }
        for export_id, lines in enumerate(files)
    ]


def _with_duplicates(rng, rows):
    return rows + rng.choices(rows, k=len(rows) // 5)


def _predictions(rng, states):
    rows = []
    for prediction_id, source in enumerate(rng.sample(states, 400) + [states[5]] * 150):
        error_deg = rng.choice([0.001, 0.02, 0.5])
        rows.append(
            {
                "prediction_id": prediction_id,
                "state_id": rng.choice([source["state_id"]] * 8 + [None, -1]),
                "icao24": source["icao24"] or "",
                "source_snapshot": rng.choice(
                    [source["source_snapshot"]] * 30 + ["unknown"]
                ),
                "generated_at": rng.choice(
                    [
                        _hours_from_noon(-2),
                        _hours_from_noon(0),
                        _hours_from_noon(1),
                        None,
                    ]
                ),
                "model_version": 9 if source is states[5] else rng.choice([1, 2, None]),
                "next_latitude": rng.choice(
                    [(source["latitude"] or 0) + error_deg] * 9 + [None]
                ),
                "next_longitude": (source["longitude"] or 0) + error_deg,
                "next_on_ground_probability": rng.choice(
                    [0.0, 0.15, 0.3, 0.35, 0.5, 1.0, None]
                ),
                "next_on_ground_threshold": rng.choice([0.35, None]),
            }
        )
    return _with_duplicates(rng, rows)


def _requests(rng):
    replies = [
        '{"labels": ["a", "b", "c", "b"], "scores": [0.1, 0.7, 0.1, 1]}',
        '{"labels": ["a", 2, null, "d", "e"], "scores": ["0.9", 0.8, 0.7, -1e-3]}',
        '[{"label": "x", "score": 0.5}, 3, {"label": "y"}, {"label": " w", "score": 0.5}]',
        '[{"label": "x", "score": true}]',
        *[
            '{"labels": ["a"]}',
            '{"error": "busy"}',
            '{"labels": ["a"], "sco',
            "",
            "[]",
            "7",
            None,
        ],
    ]
    prediction = {
        "next_latitude": 1.0,
        "next_longitude": None,
        "next_on_ground_probability": 0.5,
    }
    rows = [
        {
            "request_id": request_id,
            "requested_at": _hours_from_noon(rng.choice([-3, -2, 0, 0, 0, 0.5, 5])),
            "icao24": rng.choice(
                [HOT_AIRCRAFT] * 8
                + _ADDRESSES[:8]
                + _EDGE_CASE_ADDRESSES
                + ["nobody", "ABCDEF"]
            ),
            "service_reply": rng.choice(
                [None, None, prediction, dict.fromkeys(prediction)]
            ),
            "risk_reply": replies[request_id % len(replies)],
        }
        for request_id in range(200)
    ]
    return _with_duplicates(rng, rows)


def _runs(rng):
    start_offsets = [
        rng.choice([-40, -28, -16, -9, -7, -2, 0, 0, 5, 12, 30]) for _ in range(120)
    ]
    return [
        {
            "run_id": run_id,
            "site_id": rng.choice([1] * 12 + list(range(2, 30))),
            "started_at": _hours_from_noon(offset),
            "fetch_ok": rng.choice([True, False, None]),
            "snapshot_written_at": rng.choice(
                [None, *[_hours_from_noon(offset - n) for n in (1, 72, 73)]]
            ),
        }
        for run_id, offset in enumerate(start_offsets)
    ]


def _reports(rng):
    def make_object(**choices):
        """Build a JSON object whose fields are occasionally missing, null or of the wrong type."""
        invalid_values = [None, "7", True, [1], {}]
        return {
            name: rng.choice(values if rng.random() < 0.85 else invalid_values)
            for name, values in choices.items()
            if rng.random() < 0.92
        }

    def make_importance():
        return make_object(
            feature=["latitude", "longitude", "spi"],
            trajectory_distance_increase_m=[-5, 0, 0.5, 500, 499.9],
            on_ground_f1_drop=[0, 0.25, -0.1, 2],
        )

    def make_bodies():
        trajectory = make_object(
            mae_latitude=[1, 2, 5, 5.1],
            mae_longitude=[0.5, 2.0],
            mae_distance_m=[900.5, 75000, 75001, None],
            skill_score_vs_baseline=[0, -0.1, 0.4],
            baseline=[{"mae_distance_m": 1}],
        )
        on_ground = make_object(accuracy=[0.84, 0.85, 0.9, 0.95], f1=[0.09, 0.1, 0.8])
        timestamps = [
            "2025-03-11T10:00:00",
            "2025-03-08T12:00:00Z",
            "2025-03-11T09:30:00.25-02:00",
        ]
        timestamps += ["2025-03-10", "soon"]
        baseline = make_object(
            trajectory_mae_distance_m=[0.1, 100], on_ground_f1=[0.49, 0.5]
        )
        return {
            "validation": make_object(
                status=["PASSED", "Failed", "ok"], success=[True, False, None]
            ),
            "drift": make_object(status=["", "Success", "failed"], result=["", "TRUE"]),
            "training": make_object(
                models=[
                    make_object(
                        trajectory_lstm=[trajectory],
                        on_ground_lstm=[on_ground],
                        x=[baseline],
                    )
                ]
            ),
            "compression": make_object(summary=[make_object(model_count=[0, 2, 2])]),
            "explainability": make_object(
                status=["available"] * 5 + ["Available"],
                sample_size=[199, 200],
                repeats=[2, 3],
                baseline=[baseline],
                feature_importance=[
                    [make_importance() for _ in range(rng.choice([0, 3, 12]))]
                ],
            ),
            "batch": make_object(count=[0, 4, 4.0, 4.5], generated_at_utc=timestamps),
        }

    invalid_bodies = ["{}", "[]", "", "null", '{"status": "ok"', '{"status": "ok"} x']
    return [
        {
            "run_id": run_id,
            "kind": kind,
            "body": rng.choice(invalid_bodies + [json.dumps(body)] * 30),
        }
        for run_id in range(2, 125)
        for kind, body in make_bodies().items()
        if rng.random() < 0.92
    ]


def _artifacts(rng):
    names = [
        *SITE_ARTIFACTS,
        "trajectory_lstm.onnx.gz",
        "Preprocessors.PKL",
        "notes.txt",
    ]
    return [
        {
            "run_id": run_id,
            "name": name,
            "size_bytes": rng.choice([0, 10, 250, 5 << 30]),
            "updated_at": _hours_from_noon(-rng.randrange(9)),
        }
        for run_id in range(5, 125)
        for name in names
        if rng.random() < 0.93
    ]


def _changes(rng):
    stages = [
        "Candidate",
        "Staging",
        "Production",
        "Archived",
        "staging",
        "Archived ",
        "",
        None,
    ]
    model_keys = [
        "trajectory_lstm",
        "on_ground_lstm",
        "\u00a0on_ground_lstm ",
        "Other",
        " ",
    ]
    rows = [
        {
            "change_id": change_id,
            "site_id": rng.choice([1, 1, 1, 2, 3, 4, 5, 99]),
            "model_key": rng.choice(model_keys),
            "stage": rng.choice(stages),
            "note": rng.choice(_EDGE_CASE_TEXTS),
            "updated_at": _hours_from_noon(rng.randrange(3)),
        }
        for change_id in range(120)
    ]
    return _with_duplicates(rng, rows)


def _profiles():
    profile_overrides = [
        {},
        {},
        {"low_altitude_m": 3000.0, "descent_rate_ms": -0.1, "high_velocity_ms": 20.0},
        {"attention_threshold": 1, "unstable_vertical_rate_ms": 1.0},
        {"attention_threshold": 70, "critical_threshold": 30},
        {"attention_threshold": 100, "low_altitude_m": 50.0, "descent_rate_ms": -50.0},
        {"low_altitude_m": 49.9},
        {"descent_rate_ms": 0.0},
        {"critical_threshold": 0},
    ]
    return [
        {"profile_id": i} | overrides for i, overrides in enumerate(profile_overrides)
    ]


def _areas():
    boxes = [
        (42.5, 15.5, 46.5, 19.8),
        (-90.0, -180.0, 90.0, 180.0),
        (-1e9, -1e9, 1e9, 1e9),
        (91.0, 0.0, 99.0, 200.0),
        (44.0, 17.0, 44.0, 17.0),
        (46.0, 19.0, 43.0, 16.0),
        (-5.0, -5.0, 5.0, 5.0),
        (None, 15.5, 46.5, None),
    ]
    bound_columns = ("lamin", "lomin", "lamax", "lomax")
    return [
        {"area_id": i} | dict(zip(bound_columns, box)) for i, box in enumerate(boxes)
    ]
