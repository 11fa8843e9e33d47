"""Radar jobs against a NumPy brute force over the same files, and the worked example."""

from __future__ import annotations

import math
import os
import re
from datetime import date

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from spanwatch.plans import raster
from tests.conftest import tables_dir

IMAGE = re.compile(r"\.(png|jpg|jpeg|tif|tiff)$", re.IGNORECASE)


def _frame_date(name):
    stem = re.sub(r"\.[^.]*$", "", name)
    m = re.search(r"_(\d{8})$", stem)
    if not m:
        return None
    t = m.group(1)
    try:
        return date(int(t[:4]), int(t[4:6]), int(t[6:]))
    except ValueError:
        return None


def _files(folder):
    t = pq.read_table(os.path.join(folder, "radar_frames.parquet")).to_pylist()
    for r in t:
        r["is_image"] = bool(IMAGE.search(r["file_name"]))
        r["has_pixels"] = all(r[k] is not None for k in ("pixels", "height", "width", "n_channels"))
        r["byte_ok"] = r["has_pixels"] and len(r["pixels"]) == r["height"] * r["width"] * r["n_channels"]
        r["frame_date"] = _frame_date(r["file_name"])
    return t


def _grey(r):
    a = np.frombuffer(r["pixels"], dtype=np.uint8).reshape(-1, r["n_channels"]).astype(float)
    k = min(3, r["n_channels"])
    return a[:, :k].sum(axis=1) / k / 255.0


def _expected_change(folder, by_time):
    files = [r for r in _files(folder) if r["is_image"] and r["byte_ok"]]
    out = {}
    by_bridge = {}
    for r in files:
        by_bridge.setdefault(r["bridge_id"], []).append(r)
    for b, rs in by_bridge.items():
        if by_time:
            rs.sort(key=lambda r: (r["frame_date"] is None, r["frame_date"] or date.min, r["file_name"]))
        else:
            rs.sort(key=lambda r: r["file_name"])
        base = rs[0]
        g0 = _grey(base)
        n0 = (g0 - g0.min()) / (g0.max() - g0.min() + 1e-9)
        for r in rs:
            if (r["height"], r["width"]) != (base["height"], base["width"]):
                continue
            g = _grey(r)
            n = (g - g.min()) / (g.max() - g.min() + 1e-9)
            d = np.abs(n - n0)
            pos = d[d > 0]
            mask = (d > 0) & (d >= np.quantile(pos, 0.97)) if len(pos) else np.zeros(len(d), bool)
            heat = d / (d.max() + 1e-9)
            coh = np.clip(1 - 0.85 * heat, 0, 1)
            out[(b, r["file_name"])] = (mask.mean(), heat.mean(), coh.mean(), r["frame_date"])
    return out


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_change_detection_matches_brute_force(spark, out_dir, dataset):
    folder = tables_dir(dataset)
    expected = _expected_change(folder, by_time=False)
    got = {(r.bridge_id, r.file_name): r for r in raster.raster_change_detection(spark, folder, f"{out_dir}/rc-{dataset}").collect()}
    assert set(got) == set(expected)
    for k, (ratio, _, _, fdate) in expected.items():
        assert math.isclose(got[k].mask_ratio, ratio, abs_tol=1e-12), k
        assert got[k].frame_date == fdate


@pytest.mark.parametrize("dataset", ["odd"])
def test_fleet_frame_stats_match_brute_force(spark, out_dir, dataset):
    folder = tables_dir(dataset)
    expected = _expected_change(folder, by_time=True)
    got = {(r.bridge_id, r.file_name): r for r in raster.raster_fleet_frame_stats(spark, folder, f"{out_dir}/rf-{dataset}").collect()}
    assert set(got) == set(expected)
    for k, (ratio, energy, coh, _) in expected.items():
        assert math.isclose(got[k].mask_ratio, ratio, abs_tol=1e-12)
        assert math.isclose(got[k].deformation_energy, energy, rel_tol=1e-9, abs_tol=1e-12)
        assert math.isclose(got[k].coherence_mean, coh, rel_tol=1e-9, abs_tol=1e-12)


def test_grayscale_listing_and_validation(spark, out_dir):
    folder = tables_dir("odd")
    files = _files(folder)
    valid = [r for r in files if r["is_image"] and r["byte_ok"]]
    px = raster.frame_grayscale(spark, folder)
    assert px.count() == sum(r["height"] * r["width"] for r in valid)
    r0 = valid[0]
    g = _grey(r0).reshape(r0["height"], r0["width"])
    rows = px.filter((px.bridge_id == r0["bridge_id"]) & (px.file_name == r0["file_name"])).collect()
    for row in rows:
        assert math.isclose(row.grey, g[row.row, row.col], abs_tol=1e-12)

    listing = {(r.bridge_id, r.file_name): r for r in raster.raster_file_listing(spark, folder).collect()}
    assert set(listing) == {(r["bridge_id"], r["file_name"]) for r in files if r["is_image"]}
    for (b, f), r in listing.items():
        names = sorted(x["file_name"] for x in files if x["is_image"] and x["bridge_id"] == b)
        assert r.name_index == names.index(f)

    reasons = {(r.bridge_id, r.file_name): r.reason for r in raster.raster_frame_validation(spark, folder, f"{out_dir}/rv").collect()}
    for r in files:
        key = (r["bridge_id"], r["file_name"])
        if not r["is_image"]:
            assert reasons[key] == "not_image"
        elif not r["has_pixels"]:
            assert reasons[key] == "no_pixels"
        elif not r["byte_ok"]:
            assert reasons[key] == "byte_count"


def test_worked_example_products(spark):
    # Hand-made normalised frames: baseline and current values of four pixels.
    df = spark.createDataFrame(
        [([0.0, 0.25, 1.0, 0.55], [0.0, 0.2, 0.75, 1.0])], "norm array<double>, base_norm array<double>"
    )
    r = raster.pixel_products(raster.add_change(df)).first()
    assert r.mask == [0, 0, 0, 1]
    assert np.allclose(r.phase, [0.5, 0.75, 0.75, 0.25])
    assert math.isclose(float(np.mean(r.heat)), 0.4166666657, rel_tol=1e-9)
    assert math.isclose(float(np.mean(r.coherence)), 0.6458333341, rel_tol=1e-9)


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", ["raster_file_listing", "raster_frame_validation"])
def test_listing_and_validation_match_reference_sql(spark, out_dir, dataset, name):
    from spanwatch.plans.sql_text import load_sql
    from tests.compare import assert_frames_match, spark_rows
    from tests.conftest import duck_views

    folder = tables_dir(dataset)
    job = getattr(raster, name)
    df = job(spark, folder) if name == "raster_file_listing" else job(spark, folder, f"{out_dir}/rv-{dataset}")
    ref = duck_views(folder).execute(load_sql(name)).fetchdf()
    assert_frames_match(spark_rows(df), ref, ["bridge_id", "file_name"])


def test_grey_values_are_made_a_few_frames_at_a_time():
    frames = pd.Series([bytes([i % 256, 0]) for i in range(1000)])
    made = list(raster.grey_batches(iter([(frames, pd.Series([1] * 1000))])))
    assert max(map(len, made)) <= raster.FRAMES_AT_ONCE
    assert [g[0] for part in made for g in part] == [i % 256 / 255 for i in range(1000)]
