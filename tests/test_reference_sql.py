"""Spark jobs against independent DuckDB formulations, on real and odd data."""

from __future__ import annotations

import pytest
from helpers import assert_same_rows, duckdb_over

from sensorlag.plans import  stations
from sensorlag.plans import reference_sql as R


def test_observations_with_archives_match_reference(spark, sf001):
    import gzip

    import pandas as pd
    import pyarrow.parquet as pq

    from sensorlag.plans import archive_jobs
    from sensorlag.sources.archives import unix_uncompress

    files = pq.read_table(f"{sf001}/obs_archives.parquet").to_pandas()
    rows = []
    for path, content in zip(files["path"], files["content"]):
        try:
            raw = gzip.decompress(content) if path.endswith(".gz") else (
                unix_uncompress(content) if path.endswith(".Z") else content)
            text = raw.decode("utf-8")
        except (OSError, EOFError, ValueError, UnicodeDecodeError):
            continue
        parts = text.split("\n")
        if parts and parts[-1] == "":
            parts.pop()
        rows += [(path, i + 1, line) for i, line in enumerate(parts)]
    con = duckdb_over(sf001)
    con.register("archive_df", pd.DataFrame(rows, columns=["source_file", "line_no", "line"]))
    con.execute("CREATE VIEW all_lines AS SELECT source_file, line_no, line FROM obs_lines "
                "UNION ALL SELECT source_file, line_no, line FROM archive_df")
    want = con.execute(R.cleaned_observations_sql("all_lines")).df()
    assert_same_rows(archive_jobs.ingest_observations_with_archives(spark, sf001), want)
