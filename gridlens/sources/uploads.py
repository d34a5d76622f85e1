"""Uploaded meter CSV exports: header resolution, parsing, validation and type inference.

Each upload is one row holding the whole file text.  The header is resolved on that
row (before any shuffle), then the text is exploded into lines in the same task, so a
file is parsed where it is read; files are bounded in size while their number grows
with the fleet.  Fields are split on commas outside double quotes.

Header aliases, in priority order (names match exactly, case included):

* time:   date, Date, DATE, timestamp, Timestamp, time, Time
* energy: Usage_kWh, kWh, kwh, Usage, energy_kWh, Energy_kWh, Energy
* CO2:    CO2(tCO2), co2_t, CO2_t, CO2, tCO2, CO2 (t)
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions.columns import parse_ntz, stripped
from gridlens.session import shuffle_partitions

# Header names accepted for each required column, first match wins.
TIME_ALIASES = ["date", "Date", "DATE", "timestamp", "Timestamp", "time", "Time"]
ENERGY_ALIASES = ["Usage_kWh", "kWh", "kwh", "Usage", "energy_kWh", "Energy_kWh", "Energy"]
CO2_ALIASES = ["CO2(tCO2)", "co2_t", "CO2_t", "CO2", "tCO2", "CO2 (t)"]
# Optional header names and the output column each fills.
OPTIONAL_COLUMNS = {
    "Lagging_Current_Reactive.Power_kVarh": "kvarh_lag",
    "Leading_Current_Reactive_Power_kVarh": "kvarh_lead",
    "Lagging_Current_Power_Factor": "pf_lag",
    "Leading_Current_Power_Factor": "pf_lead",
    "WeekStatus": "week_status",
    "Load_Type": "load_type",
}
# Time patterns tried when an upload declares none.
DEFAULT_TIME_PATTERNS = ["yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd HH:mm"]
# Comma not inside double quotes.
FIELD_SEPARATOR = ',(?=(?:[^"]*"[^"]*")*[^"]*$)'
# A finite decimal number (optional sign, digits with an optional fraction, optional exponent).
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Values the lenient CSV reader treats as missing.
MISSING_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

UPLOAD_ROW_SCHEMA = (
    "upload_id long, line_no int, meter_id string, ts timestamp_ntz, kwh double, co2_t double, kvarh_lag double, "
    "kvarh_lead double, pf_lag double, pf_lead double, week_status string, load_type string"
)
UPLOAD_ROW_COLUMNS = [part.split()[0] for part in UPLOAD_ROW_SCHEMA.split(", ")]


def split_fields(line: Column) -> Column:
    """Array of the raw fields of a CSV line (quotes kept).  Lines without a double quote
    take the plain comma split; only quoted lines pay for the quote-aware pattern."""
    return F.when(F.instr(line, '"') > 0, F.split(line, FIELD_SEPARATOR)).otherwise(F.split(line, ","))


def unquote(field: Column) -> Column:
    """A field without enclosing double quotes, doubled quotes undone.  Only fields that
    start with a quote pay for the patterns."""
    inner = F.regexp_replace(F.regexp_extract(field, r'^"(.*)"$', 1), '""', '"')
    return F.when(F.startswith(field, F.lit('"')), F.when(field.rlike(r'^".*"$'), inner).otherwise(field)).otherwise(field)


def decimal_or_null(field: Column) -> Column:
    """The trimmed field as a double when it is a finite decimal number, else NULL."""
    t = F.trim(unquote(field))
    v = F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
    return F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)


def _first_present(header: Column, names: list[str]) -> tuple[Column, Column]:
    """(1-based index, name) of the first of ``names`` present in ``header``; (0, NULL)
    when none is."""
    idx = F.lit(0)
    name = F.lit(None).cast("string")
    for n in reversed(names):
        pos = F.array_position(header, F.lit(n))
        idx = F.when(pos > 0, pos).otherwise(idx)
        name = F.when(pos > 0, F.lit(n)).otherwise(name)
    return idx.cast("int"), name


def resolve_headers(uploads: DataFrame) -> DataFrame:
    """Upload rows with their header resolved: ``_hdr`` (field names), ``_i_time``,
    ``_i_kwh``, ``_i_co2`` and ``_i_<output>`` for the optional columns (1-based, 0 when
    absent), ``time_col``, ``kwh_col``, ``co2_col``, ``status`` and ``extra_cols``."""
    first_line = F.regexp_replace(F.substring_index("content", "\n", 1), "\r$", "")
    hdr = F.transform(split_fields(first_line), lambda f: unquote(f))
    r = uploads.withColumn("_hdr", hdr)
    cols = {}
    for role, names in (("time", TIME_ALIASES), ("kwh", ENERGY_ALIASES), ("co2", CO2_ALIASES)):
        i, n = _first_present(F.col("_hdr"), names)
        cols[f"_i_{role}"] = i
        cols[f"{role}_col"] = n
    for name, out in OPTIONAL_COLUMNS.items():
        cols[f"_i_{out}"] = F.array_position(F.col("_hdr"), F.lit(name)).cast("int")
    r = r.withColumns(cols)
    status = (
        F.when(F.col("_i_time") == 0, "missing_time")
        .when(F.col("_i_kwh") == 0, "missing_kwh")
        .when(F.col("_i_co2") == 0, "missing_co2")
        .otherwise("ok")
    )
    mapped = [F.col("_i_time"), F.col("_i_kwh"), F.col("_i_co2")] + [
        F.col(f"_i_{out}") for out in OPTIONAL_COLUMNS.values()
    ]
    n_mapped = sum((F.when(m > 0, 1).otherwise(0) for m in mapped[1:]), F.when(mapped[0] > 0, 1).otherwise(0))
    return r.withColumn("status", status).withColumn("extra_cols", (F.size("_hdr") - n_mapped).cast("int"))


def upload_lines(resolved: DataFrame) -> DataFrame:
    """Non-blank data lines of every upload (header excluded) with ``line_no`` (0-based
    position of the line in the file, the header being line 0) and ``_f`` (raw fields).

    Uploads are spread over tasks by ``upload_id`` first, so files stored together are
    split into lines and parsed in parallel; each file stays whole in one task."""
    spread = resolved.repartition(shuffle_partitions(resolved.sparkSession), "upload_id")
    exploded = spread.select(
        *[c for c in spread.columns if c != "content"],
        F.posexplode(F.split("content", "\n")).alias("line_no", "_line"),
    )
    return _data_lines(exploded)


def _data_lines(lines: DataFrame) -> DataFrame:
    """The non-blank lines ``_line`` after the header, with their raw fields ``_f``."""
    return (
        lines.withColumn("_line", F.regexp_replace("_line", "\r$", ""))
        .filter((F.col("line_no") > 0) & (F.trim("_line") != ""))
        .withColumn("_f", split_fields(F.col("_line")))
        .withColumn("line_no", F.col("line_no").cast("int"))
    )


def _field(i: str) -> Column:
    return F.when(F.col(i) > 0, F.try_element_at("_f", F.greatest(F.col(i), F.lit(1))))


def _parsed_time() -> Column:
    t = F.trim(unquote(_field("_i_time")))
    declared = parse_ntz(t, F.col("date_format"))
    default = F.coalesce(*[parse_ntz(t, p) for p in DEFAULT_TIME_PATTERNS])
    return F.when(F.col("date_format").isNotNull(), declared).otherwise(default)


def _text(i: str) -> Column:
    v = unquote(_field(i))
    return F.when(v != "", v)


def parsed_upload_lines(uploads: DataFrame) -> DataFrame:
    """Every data line of usable uploads with typed fields; ``ts`` NULL when the time
    does not parse (the line is then quarantined rather than ingested)."""
    return _typed_lines(upload_lines(resolve_headers(uploads).filter(F.col("status") == "ok")))


def _typed_lines(lines: DataFrame) -> DataFrame:
    return lines.select(
        "upload_id",
        "line_no",
        "meter_id",
        _parsed_time().alias("ts"),
        decimal_or_null(_field("_i_kwh")).alias("kwh"),
        decimal_or_null(_field("_i_co2")).alias("co2_t"),
        decimal_or_null(_field("_i_kvarh_lag")).alias("kvarh_lag"),
        decimal_or_null(_field("_i_kvarh_lead")).alias("kvarh_lead"),
        decimal_or_null(_field("_i_pf_lag")).alias("pf_lag"),
        decimal_or_null(_field("_i_pf_lead")).alias("pf_lead"),
        _text("_i_week_status").alias("week_status"),
        _text("_i_load_type").alias("load_type"),
        F.col("_line").alias("raw_line"),
        (F.col("_i_week_status") > 0).alias("has_week_status"),
    )


def ingest_csv_uploads(uploads: DataFrame) -> DataFrame:
    """Typed reading rows of every uploaded CSV: one row per data line whose time parses
    (repeated lines and re-uploads kept).  Columns: ``UPLOAD_ROW_COLUMNS``."""
    return parsed_upload_lines(uploads).filter(F.col("ts").isNotNull()).select(*UPLOAD_ROW_COLUMNS)


def quarantined_upload_lines(uploads: DataFrame) -> DataFrame:
    """Data lines of usable uploads whose time does not parse, with the raw text."""
    return parsed_upload_lines(uploads).filter(F.col("ts").isNull()).select("upload_id", "line_no", "meter_id", "raw_line")


def rejected_uploads(uploads: DataFrame) -> DataFrame:
    """The uploads without a time, energy or CO2 column, as far as their headers tell."""
    return resolve_headers(uploads).where("status != 'ok'").select(*uploads.columns)


def upload_validation(uploads: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Per upload: the header columns taken as time, energy and CO2, the status, line
    counts and the number of pass-through header fields.  With ``parsed``, the kept lines of
    ``parsed_upload_lines``, only rejected uploads are split into lines again."""
    resolved = resolve_headers(uploads)
    lines = upload_lines(resolved if parsed is None else resolved.where("status != 'ok'"))
    kept = F.when(F.col("status") == "ok", _parsed_time().isNotNull()).otherwise(F.lit(False))
    lines = lines.select("upload_id", kept.alias("_kept"))
    if parsed is not None:
        lines = lines.unionByName(parsed.select("upload_id", F.col("ts").isNotNull().alias("_kept")))
    counts = lines.groupBy("upload_id").agg(F.count(F.lit(1)).alias("_n_lines"), F.count_if("_kept").alias("_n_kept"))
    base = resolved.select("upload_id", "meter_id", "status", "time_col", "kwh_col", "co2_col", "extra_cols")
    out = base.join(counts, "upload_id", "left")
    n_lines = F.coalesce(F.col("_n_lines"), F.lit(0)).cast("long")
    n_kept = F.coalesce(F.col("_n_kept"), F.lit(0)).cast("long")
    ok = F.col("status") == "ok"
    return out.select(
        "upload_id",
        "meter_id",
        "status",
        "time_col",
        "kwh_col",
        "co2_col",
        n_lines.alias("n_lines"),
        n_kept.alias("n_kept"),
        F.when(ok, n_lines - n_kept).otherwise(F.lit(0)).cast("long").alias("n_bad_time"),
        "extra_cols",
    )


def infer_upload_schema(uploads: DataFrame) -> DataFrame:
    """Per upload and header column: the type a lenient CSV reader infers.

    Values in ``MISSING_TOKENS`` count as missing.  A column is 'int64' when every value
    is an integer and none is missing, 'float64' when every present value is a number
    (or all are missing), else 'object' (text).  Columns: upload_id, column_index,
    column_name, role, inferred_type, n_values, n_missing.
    """
    resolved = resolve_headers(uploads)
    lines = upload_lines(resolved)
    cells = lines.select(
        "upload_id", "_hdr", "_i_time", "_i_kwh", "_i_co2",
        *[f"_i_{out}" for out in OPTIONAL_COLUMNS.values()],
        F.posexplode("_f").alias("_pos", "_raw"),
    )
    v = F.trim(unquote(F.col("_raw")))
    missing = v.isin(*MISSING_TOKENS)
    is_int = v.rlike(r"^[+-]?[0-9]+$")
    is_num = v.rlike(DECIMAL_PATTERN) | v.rlike(r"^[+-]?(inf|Inf|infinity|Infinity)$")
    idx = (F.col("_pos") + 1).cast("int")
    role = (
        F.when(idx == F.col("_i_time"), "time")
        .when(idx == F.col("_i_kwh"), "kwh")
        .when(idx == F.col("_i_co2"), "co2_t")
    )
    for out in OPTIONAL_COLUMNS.values():
        role = role.when(idx == F.col(f"_i_{out}"), out)
    role = role.otherwise("pass_through")
    g = cells.withColumn("_idx", idx).withColumn("_role", role).groupBy("upload_id", "_idx").agg(
        F.first(F.try_element_at("_hdr", F.col("_idx"))).alias("column_name"),
        F.first("_role").alias("role"),
        F.count_if(~missing).alias("n_values"),
        F.count_if(missing).alias("n_missing"),
        F.count_if(~missing & ~is_int).alias("_not_int"),
        F.count_if(~missing & ~is_num).alias("_not_num"),
    )
    kind = (
        F.when(F.col("_not_num") > 0, "object")
        .when((F.col("_not_int") == 0) & (F.col("n_missing") == 0) & (F.col("n_values") > 0), "int64")
        .otherwise("float64")
    )
    return g.select(
        "upload_id",
        F.col("_idx").alias("column_index"),
        "column_name",
        "role",
        kind.alias("inferred_type"),
        F.col("n_values").cast("long"),
        F.col("n_missing").cast("long"),
    )


def _file_rows(files: DataFrame, meter_id: str | None, date_format: str | None) -> DataFrame:
    """Files in the shape of upload rows: an id derived from the path, the modification time
    as upload time, and ``meter_id`` given or taken from the file name (the part before the
    first ``_`` or ``.``)."""
    meter = F.lit(meter_id) if meter_id else F.regexp_extract("file_name", r"^([^_.]+)", 1)
    return files.withColumns({
        "upload_id": F.abs(F.xxhash64("file_path")), "meter_id": meter, "date_format": F.lit(date_format).cast("string"),
    }).withColumnRenamed("file_modification_time", "uploaded_at")


def csv_files_as_uploads(spark, path: str, meter_id: str | None = None, date_format: str | None = None) -> DataFrame:
    """Meter CSV exports stored as files (a folder or glob) as upload rows, one per file with
    its whole text, for files that fit in a row; ``read_meter_csv`` reads those of any size."""
    files = spark.read.text(path, wholetext=True).select(F.col("value").alias("content"), "_metadata.*")
    columns = ["upload_id", "meter_id", "file_name", "uploaded_at", "date_format", "content"]
    return _file_rows(files, meter_id, date_format).select(*columns)


def read_meter_csv(spark, path: str, meter_id: str | None = None, date_format: str | None = None) -> DataFrame:
    """Typed reading rows of meter CSV files at ``path`` (see ``ingest_csv_uploads``).

    A large file is read in pieces by many tasks.  A first pass counts the lines of each piece
    and picks the first line of each file; every line then gets its number and the header of
    its file."""
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("value").alias("_line"), F.monotonically_increasing_id().alias("_id"),
        *[f"_metadata.{c}" for c in ("file_path", "file_name", "file_modification_time", "file_block_start")],
    )
    piece = ["file_path", "file_block_start"]
    pieces = lines.groupBy(*piece, "file_name", "file_modification_time").agg(
        F.min("_id").alias("_first"), F.count("*").alias("_n"), F.min_by("_line", "_id").alias("_line"))
    order = Window.partitionBy("file_path").orderBy("file_block_start")
    before = F.coalesce(F.sum("_n").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    pieces = pieces.select("*", before.alias("_before"), F.first("_line").over(order).alias("content"))
    headers = resolve_headers(_file_rows(pieces, meter_id, date_format)).where("status = 'ok'").drop("_line", "content")
    numbered = lines.select("_line", "_id", *piece).join(headers, piece)
    numbered = numbered.withColumn("line_no", F.col("_before") + F.col("_id") - F.col("_first"))
    return _typed_lines(_data_lines(numbered)).where("ts is not null").select(*UPLOAD_ROW_COLUMNS)


# Canonical names of the optional measures and labels, by their header names.
_OPTIONAL_BY_HEADER = OPTIONAL_COLUMNS


def normalize_columns(df: DataFrame) -> DataFrame:
    """Renames the columns of a meter CSV read with a header (``spark.read.csv(path,
    header=True)``) to canonical names: ``raw_ts``, ``kwh``, ``co2_t``, the optional
    measures and labels; adds absent optional columns as NULL; keeps pass-through
    columns, suffixing any whose name collides (case-insensitively) with a canonical one.

    Columns are renamed by position, since header names such as ``kWh`` and ``kwh`` can
    both be present and Spark resolves names case-insensitively.  Raises when the time,
    energy or CO2 column is missing.
    """
    known = set(TIME_ALIASES + ENERGY_ALIASES + CO2_ALIASES) | set(_OPTIONAL_BY_HEADER)
    names = []
    for i, n in enumerate(df.columns):
        # Spark's CSV reader suffixes duplicate header names with their position.
        base = n[: -len(str(i))] if n.endswith(str(i)) else n
        names.append(base if n not in known and base in known else n)
    chosen = {}
    for role, aliases in (("raw_ts", TIME_ALIASES), ("kwh", ENERGY_ALIASES), ("co2_t", CO2_ALIASES)):
        hit = next((a for a in aliases if a in names), None)
        if hit is None:
            raise ValueError(f"no column for {role}; expected one of {aliases}")
        chosen[names.index(hit)] = role
    for header, out in _OPTIONAL_BY_HEADER.items():
        if header in names and names.index(header) not in chosen:
            chosen[names.index(header)] = out
    canonical = {c.lower() for c in ["raw_ts", "kwh", "co2_t", *_OPTIONAL_BY_HEADER.values()]}
    renamed = []
    for i, n in enumerate(names):
        if i in chosen:
            renamed.append(chosen[i])
        elif n.lower() in canonical:
            renamed.append(f"{n}_extra")
        else:
            renamed.append(n)
    out = df.toDF(*renamed)
    for c in _OPTIONAL_BY_HEADER.values():
        if c not in out.columns:
            kind = "string" if c in ("week_status", "load_type") else "double"
            out = out.withColumn(c, F.lit(None).cast(kind))
    return out


def parse_timestamps(df: DataFrame, formats: list[str] | None = None) -> DataFrame:
    """Adds ``ts`` parsed from the trimmed ``raw_ts`` with the first of ``formats`` that
    fits (ISO with or without seconds by default) and drops rows where none fits."""
    t = stripped(F.col("raw_ts").cast("string"))
    ts = F.coalesce(*[parse_ntz(t, f) for f in (formats or DEFAULT_TIME_PATTERNS)])
    return df.withColumn("ts", ts).filter(F.col("ts").isNotNull())


def coerce_measures(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Casts the measures to double leniently: text that is not a finite decimal number,
    NaN and infinities become NULL."""
    cols = cols or ["kwh", "co2_t", *[c for c in _OPTIONAL_BY_HEADER.values() if c not in ("week_status", "load_type")]]
    return df.withColumns({c: decimal_or_null(F.col(c).cast("string")) for c in cols if c in df.columns})
