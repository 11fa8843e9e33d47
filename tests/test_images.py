"""A folder of PNG files loads into the frame layout and runs through change detection."""

from __future__ import annotations

import os
import struct
import tempfile
import zlib

import numpy as np

from spanwatch.plans import raster
from spanwatch.sources.images import read_image_folder


def write_png(path: str, grey: np.ndarray) -> None:
    """Write an 8-bit RGB PNG whose three channels all hold ``grey`` (made-up test image)."""
    h, w = grey.shape
    rgb = np.repeat(grey[:, :, None], 3, axis=2).astype(np.uint8)
    raw = b"".join(b"\x00" + rgb[r].tobytes() for r in range(h))

    def chunk(kind: bytes, data: bytes) -> bytes:
        return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data) & 0xFFFFFFFF)

    png = b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", struct.pack(">IIBBBBB", w, h, 8, 2, 0, 0, 0))
    png += chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b"")
    with open(path, "wb") as fh:
        fh.write(png)


def test_png_folder_loads_and_runs(spark):
    root = tempfile.mkdtemp(prefix="frames-")
    os.makedirs(f"{root}/BRG-X")
    rng = np.random.default_rng(5)
    base = rng.integers(0, 256, size=(8, 8))
    write_png(f"{root}/BRG-X/sar_20240101.png", base)
    changed = base.copy()
    changed[0, 0] = 255 - changed[0, 0]
    write_png(f"{root}/BRG-X/sar_20240113.png", changed)
    frames = read_image_folder(spark, root)
    rows = {r.file_name: r for r in frames.collect()}
    assert set(rows) == {"sar_20240101.png", "sar_20240113.png"}
    assert rows["sar_20240101.png"].height == 8 and rows["sar_20240101.png"].n_channels == 3
    files = raster.frame_files(frames)
    out = {r.file_name: r.mask_ratio for r in raster.change_frames(files, raster.name_order()).select("file_name", raster.mask_ratio().alias("mask_ratio")).collect()}
    assert out["sar_20240101.png"] == 0.0
    assert out["sar_20240113.png"] > 0.0
