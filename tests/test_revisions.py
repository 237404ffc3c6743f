"""How often delivered air-quality readings are revised, on lines made up for the test."""

from __future__ import annotations

import tempfile

from sensorlag.plans import quality


def _line(city, hour, value):
    return f"{city},PM2.5,2013-01-05 {hour:02d}:00,2013,1,5,{hour},{value},ug,1 Hr,Valid"


def test_revisions_compare_first_and_last_delivery(spark):
    rows = [
        ("b.csv", 1, "2013-02-01", _line("Here", 1, 40)), ("b.csv", 1, "2013-02-01", _line("Here", 1, 40)),
        ("a.csv", 1, "2013-03-01", _line("Here", 1, 50)),  # lands later, though its name sorts first
        ("b.csv", 2, "2013-02-01", _line("Here", 2, 10)), ("a.csv", 2, "2013-03-01", _line("Here", 2, 10)),
        ("b.csv", 3, "2013-02-01", _line("Here", 3, 10)), ("a.csv", 3, "2013-03-01", _line("Here", 3, -999)),
        ("c.csv", 4, None, _line("Here", 4, 7)), ("a.csv", 4, "2013-03-01", _line("Here", 4, 3)),
        ("d.csv", 1, None, _line("There", 1, 5)), ("d.csv", 2, None, None), (None, None, None, None),
    ]
    folder = tempfile.mkdtemp(prefix="revisions-")
    (spark.createDataFrame(rows, "source_file string, line_no long, landed_at string, line string")
     .selectExpr("source_file", "line_no", "cast(landed_at AS timestamp) AS landed_at", "line").write.parquet(f"{folder}/aqi_lines.parquet"))
    got = {r.cityName: tuple(r)[1:] for r in quality.reading_revisions(spark, folder).collect()}
    assert got == {"Here": (4, 3, 2, 7.0, 10), "There": (1, 0, 0, None, None)}
