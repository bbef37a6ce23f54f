"""Pure-Python reference implementations of parsing and statistical tests SQL cannot express."""

import csv
import json
import math
import re
import statistics
from bisect import bisect_right
from collections import Counter, defaultdict
from datetime import UTC, datetime
from decimal import Decimal

from wakeline.schema import CATEGORIES, HISTORY_KEY, MEASURES, STATE_TYPES

_DECIMAL = re.compile(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", re.ASCII)


def parse_json(text):
    try:
        return json.loads(text)
    except ValueError:
        return None


def is_number(value):
    return type(value) in (int, float)


def coerce_value(value, data_type):
    if data_type == "string":
        return value if isinstance(value, str) else None
    if data_type == "boolean":
        if isinstance(value, str):
            return value.strip().lower() in ("true", "1", "yes")
        return bool(value) if isinstance(value, int | float) else None
    if data_type == "timestamp":
        return _parse_timestamp(value)
    if data_type == "array<int>":
        is_int_array = isinstance(value, list) and all(
            type(n) is int and abs(n) < 2**31 for n in value
        )
        return value if is_int_array else None
    if not (is_number(value) or isinstance(value, str) and _DECIMAL.fullmatch(value)):
        return None
    if data_type == "double":
        return float(value) if math.isfinite(float(value)) else None
    exact = Decimal(value)
    limit = 2**31 if data_type == "int" else 2**63
    return int(exact) if -limit <= exact < limit and exact == int(exact) else None


def _parse_timestamp(text):
    try:
        parsed = datetime.fromisoformat(text) if text and len(text) > 10 else None
    except ValueError:
        return None
    return parsed and (parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC))


def _from_epoch(seconds):
    return (
        None
        if seconds is None or seconds > 2e11
        else datetime.fromtimestamp(seconds, UTC)
    )


def is_snapshot_name(name):
    return re.fullmatch(r"states_.+\.json", name) is not None


def parse_snapshot(file):
    """Return the parsed snapshot, or None if the file name or payload is invalid."""
    document = parse_json(file["payload"])
    is_valid = isinstance(document, dict) and isinstance(
        document.get("states"), list | None
    )
    return document if is_valid and is_snapshot_name(file["file_name"]) else None


def flatten(files):
    rows = []
    for file in sorted(files, key=lambda file: file["file_name"]):
        document = parse_snapshot(file) or {}
        for pos, entry in enumerate(document.get("states") or []):
            if isinstance(entry, list):
                fields = zip(STATE_TYPES.items(), entry + [None] * len(STATE_TYPES))
                row = {
                    name: coerce_value(value, data_type)
                    for (name, data_type), value in fields
                }
                snapshot_time = coerce_value(document.get("time"), "bigint")
                row |= {
                    "callsign": row["callsign"] and row["callsign"].strip(),
                    "snapshot_time": snapshot_time,
                    "snapshot_time_utc": _from_epoch(snapshot_time),
                    "source_snapshot": file["file_name"],
                    "event_time_utc": _from_epoch(row["last_contact"]),
                    "pos": pos,
                }
                rows.append(row)
    return rows


def last_by_key(rows):
    return {tuple(row[name] for name in HISTORY_KEY): row for row in rows}


def read_export(content):
    """Parse a CSV export into its header and a list of row dicts, omitting empty fields."""
    header_line, *data_lines = re.split(r"\r?\n", content)
    header, *rows = (
        next(csv.reader([line])) for line in [header_line, *filter(None, data_lines)]
    )
    column_indices = {name: header.index(name) for name in header}
    return header, [
        {name: row[i] for name, i in column_indices.items() if i < len(row) and row[i]}
        for row in rows
    ]


def chi_square_tail(statistic, dof):
    if statistic <= 0 or dof == 0:
        return 1.0
    x = statistic / 2
    powers = [dof / 2 - k for k in range(1, dof // 2 + 1)]
    tail = sum(math.exp(a * math.log(x) - x - math.lgamma(a + 1)) for a in powers)
    return max(1e-6, tail + (math.erfc(math.sqrt(x)) if dof % 2 else 0))


def kolmogorov_tail(x):
    terms = ((-1) ** (k - 1) * math.exp(-2 * (k * x) ** 2) for k in range(1, 2000))
    return max(1e-6, 2 * sum(terms)) if x else 1.0


def _ecdf_differences(reference, current):
    reference, current = sorted(reference), sorted(current)
    points = sorted({*reference, *current})
    return points, [
        abs(
            bisect_right(reference, x) / len(reference)
            - bisect_right(current, x) / len(current)
        )
        for x in points
    ]


def ks(reference, current):
    distance = max(_ecdf_differences(reference, current)[1])
    n = len(reference)
    m = len(current)
    return distance, kolmogorov_tail(distance * math.sqrt(n * m / (n + m)))


def wasserstein(reference, current):
    points, diffs = _ecdf_differences(reference, current)
    area = sum(
        diff * (right - left) for diff, left, right in zip(diffs, points, points[1:])
    )
    return area / max(statistics.pstdev(reference), 0.001), None


def chi_square(reference, current):
    pooled = Counter(reference + current)
    statistic = 0.0
    for observed in map(Counter, (reference, current)):
        for value, count in pooled.items():
            expected = observed.total() * count / pooled.total()
            statistic += (observed[value] - expected) ** 2 / expected
    return statistic, chi_square_tail(statistic, len(pooled) - 1)


def jensen_shannon(reference, current):
    p, q = (
        {v: n / len(sample) for v, n in Counter(sample).items()}
        for sample in (reference, current)
    )
    terms = (
        prob * math.log2(2 * prob / (p.get(value, 0) + q.get(value, 0)))
        for distribution in (p, q)
        for value, prob in distribution.items()
    )
    return math.sqrt(max(0, sum(terms) / 2)), None


def proportion(reference, current):
    success_value = max(reference + current)
    n = len(reference)
    m = len(current)
    pooled = (reference + current).count(success_value) / (n + m)
    std_error = math.sqrt(pooled * (1 - pooled) * (1 / n + 1 / m))
    z = (
        (current.count(success_value) / m - reference.count(success_value) / n)
        / std_error
        if std_error
        else 0.0
    )
    return z, max(1e-6, math.erfc(abs(z) / math.sqrt(2)))


def values(rows, column):
    return [row[column] for row in rows if row[column] is not None]


def snapshots(states):
    grouped = defaultdict(list)
    for row in states:
        grouped[row["source_snapshot"]].append(row)
    return dict(sorted(grouped.items()))


def compare_column(reference_rows, current_rows, column, is_measure=False):
    reference = values(reference_rows, column)
    current = values(current_rows, column)
    if not reference or not current:
        return {
            "test_name": "removed",
            "statistic": None,
            "p_value": None,
            "drifted": None,
        }
    distinct_count = len({*reference, *current})
    is_continuous = (is_measure or column in MEASURES) and distinct_count > 5
    if len(reference) > 1000:
        stat_test = wasserstein if is_continuous else jensen_shannon
    else:
        stat_test = (
            ks if is_continuous else chi_square if distinct_count > 2 else proportion
        )
    statistic, p = stat_test(reference, current)
    drifted = statistic >= 0.1 if p is None else p < 0.05
    return {
        "test_name": stat_test.__name__,
        "statistic": statistic,
        "p_value": p,
        "drifted": drifted,
    }


def gate(reference, current):
    columns = sorted(MEASURES + CATEGORIES)
    drift_flags = {
        name: compare_column(reference, current, name)["drifted"] for name in columns
    }
    return decide_drift(drift_flags, len(reference), len(current))


def decide_drift(drift_flags, reference_count, current_count):
    removed = [name for name in drift_flags if drift_flags[name] is None]
    drifted = [name for name in drift_flags if drift_flags[name]]
    tested_count = len(drift_flags) - len(removed)
    min_count, max_count = sorted([reference_count, current_count])
    decisions = {
        "no_columns": tested_count == 0,
        "insufficient_rows": min_count < 30,
        "reference_not_comparable": max_count > 20 * min_count,
        "dataset_drift_detected": 10 * len(drifted) >= 7 * tested_count,
        "passed": True,
    }
    decision = next(name for name, applies in decisions.items() if applies)
    return {
        "tested_columns": tested_count,
        "removed_columns": removed,
        "drifted_columns": drifted,
        "decision": decision,
        "gate_passed": decision not in ("no_columns", "dataset_drift_detected"),
    }


def replay_drift_decisions(states):
    rows_by_snapshot = snapshots(states)
    rows, reference = [], min(rows_by_snapshot)
    for name, current in rows_by_snapshot.items():
        result = gate(rows_by_snapshot[reference], current)
        rows.append({"source_snapshot": name, "reference_snapshot": reference} | result)
        reference = name if result["gate_passed"] else reference
    return rows


def great_circle_m(start, end):
    (lat1, lon1), (lat2, lon2) = (map(math.radians, point) for point in (start, end))
    lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return (
        2
        * 6_371_000
        * math.asin(math.sqrt(abs(math.sin((lat2 - lat1) / 2) ** 2 + lon_term)))
    )
