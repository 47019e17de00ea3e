"""Staged tab-separated files: scanning, typed loading with rejects, load reports.

Staged lines are rows ``(file, line_no, line)``: the line text without its
line feed, numbered from 1 (the header) within its file.  ``read_staged_files``
produces them from real (optionally gzip) files; a table of such rows can be
used directly.

Load rules, applied by ``check_lines``:

- line 1 of each file is the header and is skipped by position;
- a line is split on every tab; a wrong field count (a blank line too) rejects it;
- ``\\N`` or an empty field is NULL;
- text longer than its limit (in characters) rejects the line;
- booleans accept 0, 1, true, false in any case; integers are optionally signed
  digit strings; doubles are decimal numbers (7, 7.0, 7.33); dates are valid
  ``yyyy-MM-dd``; timestamps are valid ``yyyy-MM-ddTHH:mm:ss``; anything else
  rejects the line;
- everything else is kept verbatim (no trimming, no quote handling).

Every rule is a column expression, so a load is a single narrow pass with no
shuffle; only the per-file report aggregates (one row per file).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinestar.operators.keys import stored
from cinestar.sources.layouts import (
    BIGINT, BOOLEAN, DATE, DOUBLE, FILE_KINDS, LAYOUTS, TEXT, TIMESTAMP, Field, file_prefix,
)

NULL_MARK = "\\N"
# Whole-field shapes.  ``\z`` (not ``$``) anchors at the very end, so a
# trailing carriage return is a fault rather than being skipped over.
_INTEGER = r"^[+-]?[0-9]+\z"
_DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"

TOO_LONG, BAD_VALUE, FIELD_COUNT = "too_long", "bad_value", "field_count"


def read_staged_files(spark: SparkSession, path: str, whole_folders: bool = False, names: str = "*") -> DataFrame:
    """Read staged text files (plain or gzip) into ``(file, line_no, line)`` rows.

    ``path`` is a file, a folder of files, or a folder of folders.  By
    default each file is one staged file, named by its file name.  With
    ``whole_folders`` each folder is one staged file, named by the folder,
    whose lines run through its part files in name order; this reads folders
    written by Spark (``write_tsv``), where only the first part holds the
    header.  Only files whose names match the pattern ``names`` are read.

    Line numbers come from the scan itself: each split of a file is read in
    order, so ``monotonically_increasing_id`` counts lines within a split.
    The scan is stored once so that those ids are fixed, and so that readers of one
    file's lines skip those of others; per-split line counts (one row per split, stored
    and broadcast) then give each split's first line.
    """
    path_parts = F.split(F.col("_metadata.file_path"), "/")
    name = F.element_at(path_parts, -2) if whole_folders else F.col("_metadata.file_name")
    text = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").option("pathGlobFilter", names).text(path)
    scan = stored(text.select(
        F.col("_metadata.file_path").alias("_path"),
        name.alias("file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mid"),
        F.col("value").alias("line"),
    ))
    splits = scan.groupBy("file", "_path", "_block").agg(F.min("_mid").alias("_first"),
                                                         F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("file").orderBy("_path", "_block").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = stored(splits.select(
        "_path", "_block", "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
    ))
    return scan.join(F.broadcast(offsets), ["_path", "_block"]).select(
        "file",
        (F.col("_before") + F.col("_mid") - F.col("_first") + 1).alias("line_no"),
        "line",
    )


def lines_of_table(lines: DataFrame, table: str) -> DataFrame:
    """Staged lines of the files that load into ``table`` (name prefix match)."""
    return lines.where(F.col("file").startswith(file_prefix(table)))


def scan_tsv(lines: DataFrame) -> DataFrame:
    """Data lines as raw field lists: header skipped, split on every tab, ``\\N`` -> NULL."""
    fields = F.transform(F.split(F.col("line"), "\t", -1),
                         lambda x: F.when(x != F.lit(NULL_MARK), x))
    return lines.where(F.col("line_no") != 1).select(
        "file", F.col("line_no").cast("long").alias("line_no"), fields.alias("fields"))


def _sql_text(value: str) -> str:
    """A Python string as a Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _parse_sql(field: Field, v: str) -> str:
    """SQL of the typed value of one field's text ``v`` (NULL when it does not convert)."""
    if field.kind == TEXT:
        return v
    if field.kind == BOOLEAN:
        return (f"CASE WHEN lower({v}) IN ('1', 'true') THEN true "
                f"WHEN lower({v}) IN ('0', 'false') THEN false END")
    pattern = {BIGINT: _INTEGER, DOUBLE: _DECIMAL, DATE: _DATE, TIMESTAMP: _TIMESTAMP}[field.kind]
    return f"CASE WHEN {v} RLIKE {_sql_text(pattern)} THEN try_cast({v} AS {field.spark_type}) END"


def _fault_sql(field: Field, v: str, t: str) -> str:
    """SQL of the fault kind of one field (NULL when it is fine); ``t`` is its typed value."""
    if field.kind == TEXT:
        if not field.limit:
            return "CAST(NULL AS STRING)"
        return f"CASE WHEN length({v}) > {field.limit} THEN '{TOO_LONG}' END"
    return f"CASE WHEN {v} IS NOT NULL AND {t} IS NULL THEN '{BAD_VALUE}' END"


_MAX_FIELDS = max(len(layout) for layout in LAYOUTS.values())


def _with_values(lines: DataFrame, count: int, headers: bool = False) -> DataFrame:
    """Data lines with ``_f`` (raw split fields), ``_nf`` and ``_v1.._v<count>`` (NULL for \\N or empty)."""
    keep = [f"`{c}`" for c in lines.columns if c != "line_no"]
    split = (lines if headers else lines.where(F.col("line_no") != 1)).selectExpr(
        *keep, "CAST(line_no AS BIGINT) AS line_no", "split(line, '\\t', -1) AS _f")
    values = [f"CASE WHEN get(_f, {i}) NOT IN ({_sql_text(NULL_MARK)}, '') THEN get(_f, {i}) END AS _v{i + 1}"
              for i in range(count)]
    return split.selectExpr("*", "size(_f) AS _nf", *values)


def _first_fault_sql(faults: list[str], names: list[str]) -> str:
    """SQL of the first fault in field order as a struct (position, column, kind)."""
    parts = [f"CASE WHEN {e} IS NOT NULL THEN named_struct('position', CAST({i + 1} AS BIGINT), "
             f"'column', {n}, 'kind', {e}) END" for i, (e, n) in enumerate(zip(faults, names))]
    return f"coalesce({', '.join(parts)})"


_VERDICT = [
    "_count_ok AND _first IS NULL AS loaded",
    f"CASE WHEN NOT _count_ok THEN '{FIELD_COUNT}' ELSE _first.kind END AS kind",
    "CASE WHEN _count_ok THEN _first.column END AS column",
    "CASE WHEN _count_ok THEN _first.position END AS position",
    "CASE WHEN NOT _count_ok OR _first IS NULL THEN NULL WHEN _first.position = 1 THEN CAST(1 AS BIGINT) "
    "ELSE CAST(length(array_join(slice(_f, 1, CAST(_first.position - 1 AS INT)), '\\t')) + 2 AS BIGINT) "
    "END AS character",
]


def check_lines(lines: DataFrame, table: str, layouts: dict[str, list[Field]] = LAYOUTS, headers: bool = False) -> DataFrame:
    """Judge every data line of ``lines`` against the layout of ``table``.

    ``lines`` are the staged lines of that table's files (see
    ``lines_of_table``); line 1 of every file is skipped as its header.
    Returns ``file, line_no, line`` and further columns of ``lines``, then
    ``loaded, kind, column, position, character`` followed by the typed staging columns (NULL on rejected lines).  ``kind``
    is ``field_count``, ``too_long`` or ``bad_value`` for the first fault in
    field order; ``column`` and ``position`` (1-based) name the failing field
    and ``character`` is the 1-based offset where it starts in the line.
    ``headers`` keeps the header lines, with a NULL ``loaded``.

    The work is staged in narrow projections (split once, one value column
    per field, then typed values and faults, then the verdict), so every
    field is parsed once.
    """
    layout = layouts[table]
    n = len(layout)
    base = ["file", "line_no", "line", *(c for c in lines.columns if c not in ("file", "line_no", "line"))]
    values = _with_values(lines.select(*base), n, headers)
    typed = values.selectExpr(
        *base, "_f", "_nf", *[f"_v{i + 1}" for i in range(n)],
        *[f"{_parse_sql(f, f'_v{i + 1}')} AS _t{i + 1}" for i, f in enumerate(layout)])
    faults = [f"_e{i + 1}" for i in range(n)]
    judged = typed.selectExpr(
        *base, "_f", *[f"_t{i + 1}" for i in range(n)],
        f"_nf = {n} AS _count_ok",
        *[f"{_fault_sql(f, f'_v{i + 1}', f'_t{i + 1}')} AS _e{i + 1}" for i, f in enumerate(layout)])
    first = judged.selectExpr(
        *base, "_f", "_count_ok", *[f"_t{i + 1}" for i in range(n)],
        f"{_first_fault_sql(faults, [_sql_text(f.name) for f in layout])} AS _first")
    verdict = first.selectExpr(*base, *[f"_t{i + 1}" for i in range(n)], *_VERDICT)
    if headers:
        verdict = verdict.withColumn("loaded", F.when(F.col("line_no") != 1, F.col("loaded")))
    return verdict.selectExpr(
        *base, "loaded", "kind", "column", "position", "character",
        *[f"CASE WHEN loaded THEN _t{i + 1} END AS `{f.name}`" for i, f in enumerate(layout)])


_TABLE_OF_FILE = "CASE " + " ".join(
    f"WHEN startswith(file, {_sql_text(prefix)}) THEN '{table}'"
    for prefix, table in FILE_KINDS.items()) + " END"


def judge_all(lines: DataFrame) -> DataFrame:
    """Judge the lines of every staged file kind in one pass.

    Returns ``file, line_no, line, table_name, loaded, kind, column, position,
    character`` for the data lines of files of a known kind.  The layout of
    each line is chosen by its file kind, so the staged lines are scanned
    once whatever the number of kinds.
    """
    known = lines.selectExpr("file", "line_no", "line", f"{_TABLE_OF_FILE} AS table_name").where(
        F.col("table_name").isNotNull())
    base = ["file", "line_no", "line", "table_name", "_f"]
    # Columns of one name have one type in all layouts.
    value_of, text_of = {}, {}
    for t, layout in LAYOUTS.items():
        for i, field in enumerate(layout):
            value_of.setdefault(field.name, []).append(f"WHEN '{t}' THEN {_parse_sql(field, f'_v{i + 1}')}")
            text_of[field.name] = field.kind == TEXT
    columns = [c for c in value_of if not text_of[c]]
    values = _with_values(known, _MAX_FIELDS).selectExpr(
        "*", *[f"CASE table_name {' '.join(value_of[c])} END AS `_t_{c}`" for c in columns])
    faults, names = [], []
    for i in range(_MAX_FIELDS):
        own = {t: layout[i] for t, layout in LAYOUTS.items() if i < len(layout)}
        fault_cases = [f"WHEN '{t}' THEN {_fault_sql(f, f'_v{i + 1}', f'`_t_{f.name}`')}" for t, f in own.items()]
        name_cases = [f"WHEN '{t}' THEN {_sql_text(f.name)}" for t, f in own.items()]
        faults.append(f"CASE table_name {' '.join(fault_cases)} END AS _e{i + 1}")
        names.append(f"CASE table_name {' '.join(name_cases)} END")
    expected = "CASE table_name " + " ".join(
        f"WHEN '{t}' THEN {len(layout)}" for t, layout in LAYOUTS.items()) + " END"
    judged = values.selectExpr(*base, f"_nf = {expected} AS _count_ok", *faults)
    first = judged.selectExpr(*base, "_count_ok",
                              f"{_first_fault_sql([f'_e{i + 1}' for i in range(_MAX_FIELDS)], names)} AS _first")
    return first.selectExpr("file", "line_no", "line", "table_name", *_VERDICT)


def accepted_rows(checked: DataFrame, table: str) -> DataFrame:
    """Typed staging rows of the accepted lines."""
    return checked.where(F.col("loaded")).select(*[f.name for f in LAYOUTS[table]])


def rejected_lines(checked: DataFrame) -> DataFrame:
    """Rejected lines with the first fault: file, line_no, line, kind, column, position."""
    return checked.where(~F.col("loaded")).select(
        "file", "line_no", "line", "kind", "column", "position")


FIELD_COUNT_MESSAGE = "field_count: the line does not have the number of fields of the layout"


def _first_error_message() -> Column:
    """``<kind> in column <name> (field <n>)``, or the field-count message."""
    return F.when(F.col("_e.kind") == FIELD_COUNT, F.lit(FIELD_COUNT_MESSAGE)).otherwise(
        F.format_string("%s in column %s (field %d)", F.col("_e.kind"), F.col("_e.column"),
                        F.col("_e.position")))


def load_report(checked: DataFrame, lines: DataFrame | None = None, table: str | None = None) -> DataFrame:
    """Per file: status, lines parsed and loaded, errors, and the first error's place.

    ``checked`` are judged lines of one table (named by ``table``) or of
    several, carrying ``table_name``; ``lines`` are the staged lines they come
    from, whose headers stand for files without data lines, unless ``checked``
    holds the headers itself.  One small aggregate: a row per file.
    """
    if table is not None:
        checked = checked.withColumn("table_name", F.lit(table))
    if lines is not None:
        headers = lines.where(F.col("line_no") == 1).selectExpr("file", f"{_TABLE_OF_FILE} AS table_name")
        checked = checked.select("file", "table_name", "line_no", "loaded", "kind", "column", "position", "character").unionByName(
            headers.where(F.col("table_name").isNotNull()), allowMissingColumns=True)
    first_error = F.min(F.when(~F.col("loaded"), F.struct(
        "line_no", "kind", "column", "position", "character")))
    g = checked.groupBy("file", "table_name").agg(
        F.count("loaded").alias("rows_parsed"),
        F.count_if(F.col("loaded")).alias("rows_loaded"),
        first_error.alias("_e"),
    )
    errors = F.col("rows_parsed") - F.col("rows_loaded")
    column_name = F.when(F.col("_e.column").isNotNull(), F.format_string(
        '"%s"["%s":%d]', F.upper(F.col("table_name")), F.upper(F.col("_e.column")),
        F.col("_e.position")))
    return g.select(
        "file",
        F.when(errors == 0, F.lit("LOADED"))
        .when(F.col("rows_loaded") > 0, F.lit("PARTIALLY_LOADED"))
        .otherwise(F.lit("LOAD_FAILED")).alias("status"),
        F.col("rows_parsed").cast("long").alias("rows_parsed"),
        F.col("rows_loaded").cast("long").alias("rows_loaded"),
        errors.cast("long").alias("errors_seen"),
        F.when(F.col("_e").isNotNull(), _first_error_message()).alias("first_error"),
        F.col("_e.line_no").alias("first_error_line"),
        F.col("_e.character").alias("first_error_character"),
        column_name.alias("first_error_column_name"),
    )


def load_report_all(lines: DataFrame) -> DataFrame:
    """``load_report`` for every staged file of every kind, from one pass over the lines."""
    return load_report(judge_all(lines), lines)


def tsv_lines(df: DataFrame) -> DataFrame:
    """Rows -> unquoted tab-separated text lines (``value``) with ``\\N`` for NULL.

    Doubles are written as their shortest round-trip decimal (7.0, 7.33),
    zone-less timestamps as ``yyyy-MM-ddTHH:mm:ss``, dates as ``yyyy-MM-dd``
    and booleans as 0/1, as in the source files.
    """
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        t = f.dataType.simpleString()
        if t == "timestamp_ntz" or t == "timestamp":
            text = F.translate(c.cast("timestamp_ntz").cast("string"), " ", "T")
        elif t == "boolean":
            text = F.when(c, F.lit("1")).when(~c, F.lit("0"))
        else:
            text = c.cast("string")
        cols.append(F.coalesce(text, F.lit(NULL_MARK)))
    return df.select(F.concat_ws("\t", *cols).alias("value"))


def write_tsv(df: DataFrame, path: str, compression: str | None = None) -> None:
    """Write ``df`` as one new folder of tab-separated text with a single header line.

    The header is the first line of the folder's first file; data rows are
    written in parallel by their own tasks, with no quoting, escaping or
    trimming.  ``path`` must not exist yet.
    """
    spark = df.sparkSession
    header = spark.createDataFrame([("\t".join(df.columns),)], "value string").coalesce(1)
    writer = header.unionByName(tsv_lines(df)).write.mode("errorifexists")
    if compression:
        writer = writer.option("compression", compression)
    writer.text(path)


def read_tsv_folder(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a folder written by ``write_tsv``: line, is_header (the folder's first line)."""
    return read_staged_files(spark, path, whole_folders=True).select(
        "line", (F.col("line_no") == 1).alias("is_header"))
