"""Staging tables as CSV text and reading them back unchanged.

Spark's CSV defaults do not round-trip arbitrary text: the writer trims spaces and
escapes quotes with a backslash.  The options below write RFC-4180 style (quotes
doubled, fields with commas or quotes quoted), keep leading and trailing spaces, write
NULL and '' as an empty field (so both read back as NULL), and write timestamps with
microseconds and zone offset.  Reads take the header for column names and select by
name, so a reordered file still binds correctly.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F

log = logging.getLogger(__name__)

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
    "timestampFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
}

_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


#: Rows of one staged file.  Texts may hold line breaks, so a file is read by a single task.
STAGED_ROWS_PER_FILE = 500_000


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", **options) -> None:
    """Write ``df`` as headed CSV part files under ``path`` (replacing earlier output)."""
    df.write.mode(mode).options(**_WRITE_OPTIONS, **options).csv(path)


def read_csv(spark: SparkSession, path: str, columns: list[str],
             timestamp_columns: tuple[str, ...] = (), null_values: tuple[str, ...] = ()) -> DataFrame:
    """Read headed CSV as text, bound by header name; empty fields are NULL.

    ``null_values`` lists extra tokens to read as NULL (for example 'NA', 'N/A').
    """
    df = spark.read.options(**_READ_OPTIONS).csv(path)
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{path}: header lacks columns {missing}")
    out = []
    for c in columns:
        col = F.col(f"`{c}`")
        if null_values:
            col = F.when(~col.isin(list(null_values)), col)
        if c in timestamp_columns:
            col = F.to_timestamp(col, TIMESTAMP_FORMAT)
        out.append(col.alias(c))
    return df.select(*out)


def stage_extract(df: DataFrame, stage_path: str, name: str, rows_per_file: int = STAGED_ROWS_PER_FILE) -> dict:
    """Overwrite the staging CSV for ``name`` from ``df`` and log its row and column counts.

    The files are compressed with gzip and hold ``rows_per_file`` rows at most.

    The row count is gathered by an observation during the write itself, so the input is
    read once.  Returns the counts.
    """
    obs = Observation(f"extract_{name}")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    write_csv(observed, stage_path, compression="gzip", maxRecordsPerFile=rows_per_file)
    counts = {"rows": int(obs.get["rows"]), "columns": len(df.columns)}
    log.info("extracted %s: %d rows, %d columns", name, counts["rows"], counts["columns"])
    return counts
