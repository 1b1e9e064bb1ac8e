"""Small input tables of awkward cases. All of the data, corrupted files included, is made up for the tests."""

from __future__ import annotations

import itertools
import struct
import zlib
from collections.abc import Sequence
from datetime import UTC, datetime
from math import inf, nan
from pathlib import Path

import numpy as np

from tests.support import MEASUREMENTS, write_rows


def encode_png(pixels: np.ndarray, filters: Sequence[int] = (0,)) -> bytes:
    """Encode a PNG, cycling through `filters` by scanline and splitting the data across two IDAT chunks."""
    height, width, channels = pixels.shape
    padded = np.pad(pixels.astype(int), ((1, 0), (1, 0), (0, 0)))
    left = padded[1:, :-1]
    up = padded[:-1, 1:]
    upper_left = padded[:-1, :-1]
    neighbours = np.array([left, up, upper_left])
    paeth = np.choose(
        np.abs(left + up - upper_left - neighbours).argmin(axis=0), neighbours
    )
    residuals = [
        (pixels - predictor).astype(np.uint8)
        for predictor in (0 * up, left, up, (left + up) // 2, paeth)
    ]
    scanlines = (
        bytes([kind]) + residuals[kind][row].tobytes()
        for row, kind in zip(range(height), itertools.cycle(filters))
    )
    data = zlib.compress(b"".join(scanlines))
    header = struct.pack(
        ">IIBBBBB", width, height, 8, 2 if channels == 3 else 6, 0, 0, 0
    )
    chunks = [b"IHDR" + header, b"IDAT" + data[:5], b"IDAT" + data[5:], b"IEND"]
    framed = (
        struct.pack(">I", len(chunk) - 4) + chunk + struct.pack(">I", zlib.crc32(chunk))
        for chunk in chunks
    )
    return b"\x89PNG\r\n\x1a\n" + b"".join(framed)


def _gene_samples(rng: np.random.Generator) -> list[tuple]:
    is_poor = rng.random(90) < 0.4
    x = rng.normal(size=(90, 320)).round(2)
    x[:, :30] += is_poor[:, None]
    x[:, 40], x[:, 41], x[:, 42], x[:, 43] = (
        0.1,
        x[:, 0],
        x[:, 1].round(),
        np.where(is_poor, 0.3, x[:, 43]),
    )
    x[:, 44] += 1e6
    # A third of the samples duplicate one feature vector, across both labels.
    x[60:] = x[59]
    labels = np.where(is_poor, "poor", "good").tolist()
    rows = [(row.tolist(), label) for row, label in zip(x, labels)]
    valid = x[0].tolist()
    rows += [
        (features, None)
        for features in (
            *rng.normal(size=(4, 320)).tolist(),
            x[59].tolist(),
            None,
            valid[:5],
        )
    ]
    rows += [
        (valid, "Poor"),
        (valid, " good"),
        (valid, ""),
        (None, "good"),
        ([], "poor"),
        (valid + [1.0], "good"),
    ]
    rows += [([*valid[:-1], value], "poor") for value in (None, nan, inf, -inf)]
    ids = rng.permutation(len(rows)) * 7 - 50
    return [
        (int(ids[i]), i % 3, 9 if i == 0 else 8 if i < 4 else i % 2, *row)
        for i, row in enumerate(rows)
    ]


def _result_files() -> list[tuple]:
    header = '"","task.id","learner.id","iter","acc","fpr","fnr"'
    lines = [
        f'"{i}","t","SVM.Original.All",{i},0.8{i},0.1,0.{i}' for i in range(1, 8)
    ] + [
        '"8","t","SVM.Original.Other",8,0.01,0.1,0.4',
        '"9","a, ""b"" ","KNN.Wrapper.GA",+2," 0.5 ",1e-1,.25',
        '"10","t","LDA.original.x",1.5,NA,NaN,1.01',
        '"11",,"plain",99999999999,-0.1,0.5d,',
        '"12","t","SVM.Univariate",1,0.5',
        '"13","t","SVM.Multivariate.x",1,0.5,0.5,0.5,extra',
        "",
        " ",
    ]
    base = "\n".join([header, *lines, lines[0], ""])
    contents = [
        base,
        "﻿" + base.replace("\n", "\r\n"),
        None,
        "",
        header,
        base.replace("task.id", "task", 1),
    ]
    return [(i, None, content) for i, content in enumerate(contents)] + [
        (0, None, base)
    ]


def _exam_files() -> list[tuple]:
    header = ",".join(MEASUREMENTS)
    line = "50,1,2,130,220,0,1,150,0,1.5,2,0,2,1"
    age_values = [
        '"50"',
        " 50 ",
        ' " 50" ',
        "+50",
        "-1",
        "NA",
        "",
        "5O",
        "5.0",
        "2147483648",
        '"5,0"',
        "na",
        "1,2",
    ]
    lines = [
        line,
        line,
        "",
        header,
        line[3:],
        line.replace("1.5", "1e1"),
        line.replace("1.5", ".5"),
        "," * 13,
    ]
    base = "\n".join([header, *lines, *(age + line[2:] for age in age_values)])
    contents = [
        base,
        "﻿" + base.replace("\n", "\r\n"),
        None,
        "",
        header,
        line,
        base.replace(",", ";"),
    ]
    return [(i, i % 2, None, content) for i, content in enumerate(contents)] + [
        (0, 0, None, base)
    ]


def _fold_predictions(rng: np.random.Generator) -> list[tuple]:
    probabilities = [0.0, 0.5, 1.0, 1 / 3, 7 / 99, None, nan, -0.1, 1.5, *rng.random(8)]
    labels = ["good", "poor", "good", "Poor", None]
    rows = [
        (
            task,
            "L",
            1 + case % 2,
            case % 3,
            case,
            labels[case % 5] if case % 3 else "good",
            probabilities[case % 17],
        )
        for task, cases in (("t", range(200)), ("t ", range(0, 30, 3)))
        for case in cases
    ]
    return rows + rows[:20]


def _heart_exams(rng: np.random.Generator) -> list[tuple]:
    readings = dict(
        age=[59, 60],
        trestbps=[130, 131],
        chol=[220, 300, 301],
        thalach=[121, 120],
        oldpeak=[0.1, 0.75, 2.5],
    )
    readings |= dict(cp=[0, 1, 2, 3], slope=[0, 1, 2], thal=[None])
    rows = []
    for exam_id in rng.permutation(400).tolist():
        has_disease, values = rng.integers(2), []
        for name in MEASUREMENTS:
            choices = readings.get(name, [0, 1])
            value = choices[
                -has_disease if rng.random() < 0.4 else rng.integers(len(choices))
            ]
            values.append(
                value
                if rng.random() > 0.03
                else nan if name == "oldpeak" else [None, 9][exam_id % 2]
            )
        rows.append((exam_id, min(exam_id % 6, 3), None, *values))
    duplicates = [
        (1000 + i, 0, None, 50, 1, 0, 120, 200, 0, 0, 150, 0, 0.0, 1, 0, 0, 1)
        for i in range(200)
    ]
    return [*rows, *duplicates, (-1, 7, None, *[None] * len(MEASUREMENTS))]


def _net_arcs() -> list[tuple]:
    nets = {
        "chain": "age>target target>cp age>cp age>cp",
        "Équivalent": "target>age target>cp age>cp",
        "TBIC": "chol>target sex>target slope>target oldpeak>target target>exang cp>exang",
        "a/b": "cp>target",
        "loop": "age>sex sex>fbs fbs>age",
        "self": "age>age",
        "stranger": "thal>target age>sex",
    }
    return [
        (net, *arc.split(">")) for net, arcs in nets.items() for arc in arcs.split()
    ]


def _arc_edits() -> list[tuple]:
    flip = ("reverse", "age", "target")
    undo = ("reverse", "target", "age")
    drop = ("drop", "age", "target")
    cases = [
        None,
        [],
        [flip],
        [flip, undo] * 20,
        [drop, drop],
        [None],
        [("Drop", "age", "cp")],
        [("drop", None, "cp")],
    ]
    cases += [
        [("reverse", "age", "cp"), drop],
        [drop, ("reverse", "age", "cp")],
        [("drop", "thal", "cp")],
        [undo],
    ]
    plans = [("chain", edits) for edits in cases] + [
        (net, [drop]) for net in (None, "Chain", "loop", "stranger")
    ]
    return [(i, *plan) for i, plan in enumerate(plans)]


def evidence_rows() -> list[tuple]:
    old = ("age", "==", "old")
    disease = ("target", "==", "disease")
    cases = [
        None,
        [],
        [old],
        [old] * 50,
        [old, ("age", "!=", "old")],
        [disease],
        [("target", "!=", "disease"), old],
    ]
    cases += [
        [("chol", "!=", level) for level in ("normal", "high", "very.high")[:count]]
        for count in (1, 2, 3)
    ]
    cases += [
        [old, None],
        [("age", "=", "old")],
        [("Age", "==", "old")],
        [("age", "==", None)],
        [("sex", "==", "old")],
    ]
    rows = [
        (i, datetime(2024, 3, 1 + i, tzinfo=UTC) if i % 4 else None, tests)
        for i, tests in enumerate(cases)
    ]
    return rows + rows[:4]


def image_rows() -> list[tuple]:
    rng = np.random.default_rng(3)

    def random_pixels(*shape: int) -> np.ndarray:
        return rng.choice(
            np.uint8([0, 51, 52, 127, 128, 255]),
            shape,
            p=[0.5, 0.1, 0.1, 0.1, 0.1, 0.1],
        )

    png = encode_png(random_pixels(48, 48, 3), range(5))
    contents = [
        png,
        encode_png(random_pixels(26, 30, 4), (2, 1, 0)),
        encode_png(random_pixels(7, 4, 3), (4, 3)),
    ]
    contents += [
        encode_png(np.zeros((8, 8, 3), np.uint8)),
        None,
        b"",
        b"text",
        png[:-1],
        png[:60] + b"?" + png[61:],
    ]
    timestamps = [
        datetime(2024, 1, 31, 23, 59, tzinfo=UTC),
        datetime(2024, 2, 1, tzinfo=UTC),
        None,
    ]
    rows = [
        (i, f"scope/{i}.jpg", timestamps[i % 3], content)
        for i, content in enumerate(contents)
    ]
    return rows + rows[:2]


def _slides_and_points(rng: np.random.Generator) -> tuple[list[tuple], list[tuple]]:
    def random_xy(count: int, *bounds: float) -> list:
        return (
            np.round(rng.uniform(bounds[::2], bounds[1::2], (count, 2)) * 256) / 256
        ).tolist()

    slides = {
        (0, 32, 0, 32): list(itertools.product(range(0, 33, 4), repeat=2))
        + [(2, 0), (4, 2)],
        (-20, 20.5, 100, 130): [
            *random_xy(50, -20, 20.5, 100, 130),
            *random_xy(50, 0, 1, 110, 111),
            *[(3, 112)] * 50,
        ],
        (0, 64, 0, 16): [*random_xy(40, 0, 3, 0, 3), (40, 8), (64, 16)],
        (0, 40, 0, 2): [(20, 1), (20.5, 0.125)],
        (0, 10, 0, 10): [(4, 5), (None, 1), (1, nan), (-0.5, 1), (1, inf)],
        (0, 8, 0, 8): [(0.0, 4)] * 10 + [(-0.0, 4)] * 10,
        (5, 6, 5, 6): [],
    }
    locations = [
        (slide, *xy) for slide, points in enumerate(slides.values()) for xy in points
    ] + [(99, 1, 1)]
    ids = rng.permutation(len(locations)).tolist()
    points = [
        (point_id, *location, [1, 2, 1, 2, None, 7][point_id % 6])
        for point_id, location in zip(ids, locations)
    ]
    return [(slide, *window, None) for slide, window in enumerate(slides)], points


def write_edge_case_tables(data_dir: Path) -> str:
    rng = np.random.default_rng(0)
    slides, points = _slides_and_points(rng)
    special_names = {1: "NA", 2: " padded ", 3: 'a,"b"', 12: "x.1 `β`"}
    tables = {
        "gene_samples": _gene_samples(rng),
        "gene_probes": [
            (special_names.get(position, f"g{position}"), position)
            for position in range(320, 0, -1)
        ],
        "result_files": _result_files(),
        "fold_predictions": _fold_predictions(rng),
        "heart_exams": _heart_exams(rng),
        "exam_files": _exam_files(),
        "net_arcs": _net_arcs(),
        "arc_edits": _arc_edits(),
        "evidence_queries": evidence_rows(),
        "micrographs": image_rows(),
        "slides": slides,
        "cell_points": points,
    }
    for name, rows in tables.items():
        write_rows(data_dir, name, rows)
    return str(data_dir)
