"""Publishing the weekly bulletin again."""

import datetime as dt
import os

from trendlens.plans.bulletin import BULLETIN, FIGURES, publish


def files(path):
    return {os.path.join(folder, name) for folder, _, names in os.walk(path) for name in names if name.endswith(".parquet")}


def test_only_changed_weeks_are_written(spark, tmp_path):
    path = str(tmp_path / "bulletin")
    weeks = [dt.date(2031, 1, 6), dt.date(2031, 1, 13), dt.date(2031, 1, 20)]

    def figures(changes=()):
        """Made-up figures of two countries, some of them changed."""
        rows = {(c, w): (c, 10, 1, 100, 0.1, None) for c in ("AAA", "BBB") for w in weeks} | dict(changes)
        return spark.createDataFrame([(*row, w) for (_, w), row in rows.items()], BULLETIN.replace("revised BOOLEAN, ", "")).repartition(1)

    publish(figures(), path)
    before = files(path)
    publish(figures(), path)
    assert files(path) == before
    new = {("BBB", weeks[1]): ("BBB", 12, 1, 100, 0.12, 2), ("CCC", weeks[1]): ("CCC", 1, 0, 0, None, None)}
    publish(figures(new.items()), path)
    assert {f.split("monday=")[1][:10] for f in before ^ files(path)} == {"2031-01-13"}
    rows = spark.read.schema(BULLETIN).parquet(path).collect()
    assert len(rows) == 7 and {(r.country, r.monday): tuple(r[c] for c in ["country", *FIGURES]) for r in rows if r.revised} == new
