"""Daily values beside those of stations nearby, against all pairs."""

import numpy as np

from tundra.operators import spatial


def test_means_of_each_day_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(spatial, "STRIP", 16)
    rng = np.random.default_rng(3)
    # Around the pole and across the date line; some stations have two positions, and most are silent on most days.
    spots = [(f"s{i}", float(lat), float(lon)) for i, (lat, lon) in enumerate(zip(rng.uniform(86, 90, 150), rng.uniform(-180, 180, 150)))]
    spots += [(f"s{i}", float(lat), float(lon)) for i, (lat, lon) in enumerate(zip(rng.uniform(-1, 1, 90), rng.choice([-179.9, 179.8], 90)), 100)]
    values = [(day, f"s{i}", float(rng.integers(-30, 30))) for day in ("a", "b", "c") for i in range(195) if rng.random() < 0.4]
    found = spatial.means_within(
        spark.createDataFrame(values, "day string, id string, v double"),
        spark.createDataFrame(spots, "id string, lat double, lon double"), 100.0, "id", "v", ["day"],
    )
    near = set()
    for a, p, q in spots:
        for b, r, s in spots:
            p1, r1, d = np.radians(p), np.radians(r), np.radians(s - q)
            h = np.sin((r1 - p1) / 2) ** 2 + np.cos(p1) * np.cos(r1) * np.sin(d / 2) ** 2
            if a != b and 2 * 6371.0 * np.arcsin(np.sqrt(h)) <= 100:
                near.add((a, b))
    expected = {}
    for day, a, v in values:
        others = [w for other, b, w in values if other == day and (a, b) in near]
        if others:
            expected[day, a] = (v, len(others), round(sum(others) / len(others), 9))
    assert {(r[0], r[1]): (r[2], r[3], round(r[4], 9)) for r in found.collect()} == expected
