"""Read and validate spreadsheet CSV exports with the columns id, x_val, y_val and remark.

Spark's CSV reader tolerates malformed quoting and cannot report the file and line number of a corrupt record, so
the files are read as numbered text lines and each line is validated here.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flockwise.functions.geometry import XY, fields
from flockwise.functions.numeric import exprs, all_finite
from flockwise.plans.joins import join_lookup
from flockwise.plans.storage import materialize

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_ID_PATTERN = r"[0-9]{1,18}+"
_OPTIONAL_NUMBER_PATTERN = (
    r"(?:[+-]?+(?:[0-9]++(?:\.[0-9]*+)?+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+)?+"
)
_ANY_CELL_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'


def _cell(value_pattern: str) -> str:
    """Build a regex for a quoted or unquoted cell, allowing spaces around its value."""
    return f'(?:" *+{value_pattern} *+"| *+{value_pattern} *+)'


_VALID_LINE_PATTERN = rf"\A{_cell(_ID_PATTERN)},{_cell(_OPTIONAL_NUMBER_PATTERN)},{_cell(_OPTIONAL_NUMBER_PATTERN)},{_ANY_CELL_PATTERN}\z"


@dataclass(frozen=True)
class SheetImport:
    """Parsed CSV exports. Valid lines are deduplicated by id, keeping the last by file name and line number."""

    lines: DataFrame

    @property
    def points(self) -> DataFrame:
        """``(id, x_val, y_val)`` with one row per id. An empty cell becomes a null coordinate."""
        return self._last_lines().select("id", "last.x_val", "last.y_val")

    @property
    def rejected(self) -> DataFrame:
        """``(file_name, line_no, raw_line)`` for the lines that failed validation."""
        return self.lines.where("id IS NULL").select("file_name", "line_no", "raw_line")

    @property
    def outcomes(self) -> DataFrame:
        """Every line with its parsed values and its ``status``: ``loaded``, ``replaced`` or ``rejected``."""
        columns = ["file_name", "line_no", "status", "id", *XY]
        duplicates = self._last_lines().where("n > 1").select("id", "last")
        status = F.expr(
            "if(file_name != last.file_name OR line_no != last.line_no, 'replaced', 'loaded')"
        )
        valid = join_lookup(
            self.lines.where("id IS NOT NULL"), duplicates, ["id"], "left"
        ).withColumn("status", status)
        invalid = self.lines.where("id IS NULL").withColumn("status", F.lit("rejected"))
        return valid.select(*columns).union(invalid.select(*columns))

    def _last_lines(self) -> DataFrame:
        agg_exprs = exprs(
            "max(struct(file_name, line_no, x_val, y_val)) AS last", "count(*) AS n"
        )
        return self.lines.where("id IS NOT NULL").groupBy("id").agg(*agg_exprs)


def parse_sheets(lines: DataFrame) -> SheetImport:
    """Parse ``(file_name, line_no, raw_line)`` rows, skipping each file's header line.

    A valid line has four cells. Its id is 1 to 18 digits, and each coordinate is empty or a finite decimal number.
    """

    def parse_cell(index: int, data_type: str) -> Column:
        return F.expr(f"try_cast(btrim(cells[{index}], '\" ') AS {data_type})")

    cells = F.when(
        F.col("raw_line").rlike(_VALID_LINE_PATTERN), F.split("raw_line", ",", 4)
    )
    parsed_df = (
        lines.where("line_no != 1")
        .withColumn("cells", cells)
        .withColumns(
            {
                "id": parse_cell(0, "bigint"),
                "x_val": parse_cell(1, "double"),
                "y_val": parse_cell(2, "double"),
            }
        )
    )
    is_valid = f"id IS NOT NULL AND {all_finite(*XY)} IS NOT FALSE"
    value_exprs = (f"if({is_valid}, {name}, NULL) AS {name}" for name in ("id", *XY))
    rejected_line_expr = f"if({is_valid}, NULL, raw_line) AS raw_line"
    return SheetImport(
        materialize(
            parsed_df.selectExpr(
                "file_name", "line_no", *value_exprs, rejected_line_expr
            )
        )
    )


def read_exports(
    spark: SparkSession, folder: str, manifest: DataFrame | None = None
) -> DataFrame:
    """Read all files under ``folder`` as ``(file_name, line_no, raw_line)``, where ``file_name`` is the full path.

    Large files are read in parallel as input splits. Line numbers are derived from the splits' cumulative line counts.

    If exports were stored as part files, one per subfolder, ``manifest`` ``(subfolder, file_name,
    lines_before)`` restores the original file names and line numbers. Each header remains line 1.
    """
    split_keys = ["file_path", "file_block_start"]
    raw_df = spark.read.schema("raw_line string").text(folder, recursiveFileLookup=True)
    # Within a split, this id is consecutive from line to line.
    lines = materialize(
        raw_df.selectExpr(
            "raw_line",
            *fields("_metadata", split_keys),
            "monotonically_increasing_id() AS id",
        )
    )
    splits = (
        lines.groupBy(*split_keys)
        .agg(*exprs("count(*) AS n", "max(id) AS last_id"))
        .withColumn(
            "last_line_no",
            F.sum("n").over(
                Window.partitionBy("file_path").orderBy("file_block_start")
            ),
        )
        .withColumn("file_name", F.expr("url_decode(replace(file_path, '+', '%2B'))"))
    )
    line_no = "last_line_no - (last_id - id)"
    if manifest is not None:
        manifest = manifest.selectExpr(
            "subfolder", "file_name AS origin", "lines_before"
        )
        subfolder = F.expr("split_part(file_name, '/', -2)")
        splits = splits.withColumn("subfolder", subfolder).join(
            manifest, "subfolder", "left"
        )
        splits = splits.withColumn("file_name", F.coalesce("origin", "file_name"))
        line_no = f"{line_no} + if({line_no} = 1, 0, coalesce(lines_before, 0))"
    return join_lookup(lines, splits, split_keys).selectExpr(
        "file_name", f"{line_no} AS line_no", "raw_line"
    )
