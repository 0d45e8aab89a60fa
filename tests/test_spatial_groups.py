"""Glacier complexes and station groups against all pairs of the given tables, merged by union-find."""

import numpy as np
import pytest

from tundra.plans.geo import glacier_complexes_query
from tundra.plans.stations import colocated_station_groups_query
from tundra.sources import fixed_width, tables


def groups(places, km):
    """id -> sorted ids of its group, for ``places`` of (id, lat, lon) linked within ``km``."""
    ids, lat, lon = zip(*places)
    p, q = np.radians(np.array(lat, float)), np.radians(np.array(lon, float))
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i in range(len(ids)):
        h = np.sin((p - p[i]) / 2) ** 2 + np.cos(p) * np.cos(p[i]) * np.sin((q - q[i]) / 2) ** 2
        for j in np.flatnonzero(2 * 6371.0 * np.arcsin(np.sqrt(h)) <= km):
            a, b = find(ids[i]), find(ids[j])
            parent[max(a, b)] = min(a, b)
    members = {}
    for i in parent:
        members.setdefault(find(i), []).append(i)
    return {i: sorted(m) for m in members.values() for i in m}


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_glacier_complexes(spark, data_root, data):
    rows = tables.glaciers(spark, f"{data_root}/{data}").select("RGIId", "CenLat", "CenLon", "Area").distinct().collect()
    area = {r.RGIId: r.Area for r in rows}
    expected = groups([(r.RGIId, r.CenLat, r.CenLon) for r in rows if r.CenLat is not None and r.CenLon is not None], 1.0)
    found = glacier_complexes_query(spark, f"{data_root}/{data}").collect()
    assert len(found) == len(expected)
    for r in found:
        group = expected[r.RGIId]
        areas = [float(area[g]) for g in group if area[g] is not None]
        assert (r.complex_id, r.complex_size) == (group[0], len(group))
        assert r.complex_area == (pytest.approx(sum(areas)) if areas else None)


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_colocated_station_groups(spark, data_root, data):
    places = fixed_width.station_positions(tables.station_lines(spark, f"{data_root}/{data}")).collect()
    expected = groups([tuple(r) for r in places], 2.0)
    found = colocated_station_groups_query(spark, f"{data_root}/{data}").collect()
    assert {r.station_id: (r.group_id, r.group_size) for r in found} == {i: (g[0], len(g)) for i, g in expected.items()}
    assert len(found) == len(expected)
