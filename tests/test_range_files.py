"""Alignment from plain files. All readings and snapshots are made up for the test."""

import json

HEAD = "when,smokerTempDegF,unused\n"


def _snapshot(folder, site, minute, kelvin, text=None):
    """A poll at 12:<minute> Denver time on a winter day, 19:<minute> UTC."""
    name = f"{site}2021-11-09-12.{minute:02d}.00.000000-Tue.json"
    (folder / name).write_text(text or json.dumps({"temperature": {"temp": kelvin}}, indent=2))


def _lake(root):
    exports, raw, late = root / "exports" / "p1", root / "raw", root / "late"
    for folder in (exports, raw, late):
        folder.mkdir(parents=True)
    # Two exports overlap; one line is in both.
    (exports / "p1_2021.11.09.12.00.00-2021.11.09.12.05.00_u.csv").write_text(
        HEAD + "2021-11-09T19:00:30.000000Z,200.00,\n2021-11-09T19:01:00.000000Z,201.00,\n,202.00,\n")
    (exports / "p1_2021.11.09.12.01.00-2021.11.09.12.09.00_u.csv").write_text(
        HEAD + "2021-11-09T19:01:00.000000Z,201.00,\n2021-11-09T19:03:30.000000Z,203.00,1.00\n2021-11-09T19:08:00.000000Z,209.00,\n")
    (exports / "p2_2021.11.09.12.00.00-2021.11.09.12.05.00_u.csv").write_text("not,a,number\nx,y,z\n")
    for minute, kelvin in ((0, 273.15), (2, 283.15), (4, 293.15)):
        _snapshot(raw, "here", minute, kelvin)
    _snapshot(late, "here", 2, 999.0)  # the raw copy counts
    _snapshot(raw, "there", 0, 273.15)
    _snapshot(late, "there", 4, 273.15)
    _snapshot(raw, "there", 2, 0, text='{"temperature":')  # cut short, so no poll
    _snapshot(raw, "afar", 0, 273.15)
    return {"exports": str(root / "exports"), "raw": str(raw), "backfill": str(late)}


def test_command_line(spark, tmp_path):
    from pitwatch.__main__ import main
    folders = _lake(tmp_path)
    main(["align-files", "--exports", folders["exports"], "--snapshots", folders["raw"], "--device", "p1", "--site", "here",
          "--range", "2021.11.09.12.00.00-2021.11.09.12.04.00", "--out", str(tmp_path / "out")])
    assert spark.read.parquet(str(tmp_path / "out")).count() == 3
