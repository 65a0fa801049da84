"""Monthly hospital files landed as raw CSV text, one physical line per row.

``from_csv`` parses each line with Spark's own CSV parser (quoted fields,
doubled inner quotes, short records padded with NULL, extra fields dropped),
so the parse runs inside the JVM next to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.sources import schemas
from carelake.sources.raw import cleaned, is_rejected, offending_column

CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}


def _records(lines: DataFrame) -> DataFrame:
    """Data lines only: the header (line 1) and blank lines are skipped."""
    return lines.where((F.col("line_number") > 1) & (F.trim(F.col("line")) != ""))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Raw 38-column text records (untrimmed) with file, load time and line number."""
    ddl = ", ".join(f"`{c}` STRING" for c in schemas.raw_columns("hospital_general_info"))
    # As a generator's input a line is parsed once; the width check would otherwise parse it again for every column.
    return _records(lines).select(
        F.inline(F.array(F.from_csv(F.col("line"), ddl, CSV_OPTIONS))), "_source_file", "_loaded_at", "line_number")


def ingest_hospital_landings(lines: DataFrame) -> DataFrame:
    """Parsed records that pass the width check: trimmed, NULL tokens as NULL."""
    raw = parse_lines(lines)
    ds = "hospital_general_info"
    return cleaned(raw.where(~is_rejected(ds)), ds, ["_source_file", "_loaded_at", "line_number"])


def landing_rejects(lines: DataFrame) -> DataFrame:
    """Rejected records with file, line and the first over-wide column."""
    raw = parse_lines(lines)
    ds = "hospital_general_info"
    name, width, length = offending_column(ds)
    return raw.where(is_rejected(ds)).select(
        "_source_file", "line_number", F.trim(F.col("facility_id")).alias("record_id"),
        name.alias("offending_column"), width.alias("width"), length.alias("actual_length"))
