"""Station clustering and map colours."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from sensorstats.functions.maps import graded_color


def test_graded_colours(spark):
    df = spark.createDataFrame([(v,) for v in (15.0, 55.0, 115.0, 300.0, 600.0, -30.0, None)], "v double")
    g = graded_color(F.col("v"), (30.0, 80.0, 150.0, 600.0))
    out = df.select("v", g["band"].alias("band"), g["r"].alias("r"), g["g"].alias("g"), g["b"].alias("b")).collect()
    rgb = {r["v"]: (r["r"], r["g"], r["b"]) for r in out}

    def close(a, b):
        return all(math.isclose(x, y, abs_tol=1e-9) for x, y in zip(a, b))

    assert close(rgb[15.0], (0, 0.4, 0.5)) and close(rgb[55.0], (0.5, 0.8, 0)) and close(rgb[300.0], (1, 0, 0))
    assert close(rgb[115.0], (1, 0.4, 0)) and rgb[600.0] == (None, None, None) and rgb[None] == (None, None, None)
    assert close(rgb[-30.0], (0, -0.8, 2.0))


def test_clusters_are_a_kmeans_fixed_point(spark, data_root):
    from sensorstats.plans import monitoring

    rows = monitoring.station_profile_clusters(spark, f"{data_root}/sf0.01").collect()
    features = [f"h{h:02d}" for h in range(24)]
    members = {}
    for r in rows:
        members.setdefault(r["cluster"], []).append([r[f] for f in features])
    centres = {c: [sum(col) / len(vs) for col in zip(*vs)] for c, vs in members.items()}

    def dist(a, b):
        return math.sqrt(sum((x - y) ** 2 for x, y in zip(a, b)))

    for r in rows:
        profile = [r[f] for f in features]
        own = dist(profile, centres[r["cluster"]])
        assert math.isclose(own, r["distance"], rel_tol=1e-6, abs_tol=1e-9)
        assert all(own <= dist(profile, c) + 1e-9 for c in centres.values())
