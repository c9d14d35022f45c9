"""Comma-separated exports: declared-schema loads with quarantine, and type reports.

Format handled: one header line per file; NULL is an empty field; an empty
string is a quoted empty field; values holding commas, quotes or line breaks are
quoted, with inner quotes doubled.

Spark's CSV reader binds columns by position. To bind them by header name the
loader first reads each file's header line, groups the files by header, reads
each group with the declared schema laid out in that header's order, and then
selects the declared columns by name. The groups are few (one per distinct
header), so the plan stays small however many files there are.

A file whose values hold line breaks can't be cut, as a cut could fall inside a value, so one
task reads it whole. Large files are searched for such values first, and those without are
read by several tasks.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"
# Stands in for a quoted empty field while parsing, so it is not taken for NULL.
EMPTY_SENTINEL = "\u0000empty\u0000"

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
    "dateFormat": "yyyy-MM-dd",
}


#: Files up to this size are read whole in any case.
WHOLE_BYTES = 128 << 20


class HeaderMismatch(ValueError):
    """A file's header lacks a declared column."""


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p.getFileSystem(conf), p


def list_data_files(spark: SparkSession, folder: str, suffix: str = ".csv"):
    """Data files under ``folder``, recursively; hidden and marker entries skipped."""
    jvm, fs, p = _jvm_fs(spark, folder)
    if not fs.exists(p):
        return []
    if fs.getFileStatus(p).isFile():
        return [p.toString()]
    out, stack = [], [p]
    while stack:
        for st in fs.listStatus(stack.pop()):
            name = st.getPath().getName()
            if name.startswith((".", "_")):
                continue
            if st.isDirectory():
                stack.append(st.getPath())
            elif name.endswith(suffix):
                out.append(st.getPath().toString())
    return sorted(out)


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` as listings of its file system write it."""
    jvm, fs, p = _jvm_fs(spark, path)
    return fs.makeQualified(p).toString()


def files_version(spark: SparkSession, path: str) -> int:
    """A value that changes when a file under ``path`` is added, removed or rewritten."""
    jvm, fs, p = _jvm_fs(spark, path)
    found, files = [], fs.listFiles(p, True)
    while files.hasNext():
        st = files.next()
        found.append((st.getPath().toString(), st.getLen(), st.getModificationTime()))
    return hash(tuple(sorted(found)))


def read_header(spark: SparkSession, path: str) -> list:
    """Column names from the first line of one file (read through Hadoop, so any
    file system the cluster mounts works)."""
    jvm, fs, p = _jvm_fs(spark, path)
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        line = reader.readLine() or ""
    finally:
        stream.close()
    return [c.strip().strip('"') for c in line.split(",")] if line else []


def must_stay_whole(spark: SparkSession, files: list, whole_bytes: int = WHOLE_BYTES) -> bool:
    """Whether the files have to be parsed whole: all are small, or a line ends inside a quoted value.

    Quotes come in pairs on every line unless a value, or a faulty line, leaves one open.
    """
    def size(file: str) -> int:
        _, fs, p = _jvm_fs(spark, file)
        return fs.getFileStatus(p).getLen()

    if all(size(f) <= whole_bytes for f in files):
        return True
    odd = F.regexp_count("value", F.lit('"')) % 2 == 1
    return not spark.read.text(files).filter(odd).isEmpty()


def _read_group(spark, files, header, schema: T.StructType, options, whole_bytes) -> DataFrame:
    by_name = {f.name: f for f in schema.fields}
    missing = [f.name for f in schema.fields if f.name not in header]
    if missing:
        raise HeaderMismatch(f"header {header} of {files[0]} lacks columns {missing}")
    # parse in the file's column order; unknown extra columns are read as text
    fields = [T.StructField(c, by_name[c].dataType if c in by_name else T.StringType())
              for c in header]
    fields.append(T.StructField(CORRUPT, T.StringType()))
    opts = {**CSV_OPTIONS, "multiLine": must_stay_whole(spark, files, whole_bytes), **(options or {})}
    opts["emptyValue"] = EMPTY_SENTINEL
    df = (spark.read.options(**opts).option("mode", "PERMISSIVE")
          .option("columnNameOfCorruptRecord", CORRUPT)
          .schema(T.StructType(fields)).csv(files))
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            c = F.when(c == F.lit(EMPTY_SENTINEL), F.lit("")).otherwise(c)
        cols.append(c.alias(f.name))
    return df.select(*cols, F.col(CORRUPT), F.input_file_name().alias("_source_file"))


def read_csv_by_header(spark: SparkSession, path: str, schema: T.StructType,
                       options: dict | None = None, whole_bytes: int = WHOLE_BYTES) -> DataFrame:
    """All files under ``path`` parsed with ``schema``, columns bound by header name.

    Returns the declared columns plus ``_corrupt_record`` (the raw line of a
    record that did not parse, else NULL) and ``_source_file``. A file whose
    header lacks a declared column raises ``HeaderMismatch``.
    """
    files = list_data_files(spark, path)
    if not files:
        raise FileNotFoundError(f"no data files under {path}")
    groups: dict = {}
    for f in files:
        groups.setdefault(tuple(read_header(spark, f)), []).append(f)
    parts = [_read_group(spark, fs, list(h), schema, options, whole_bytes) for h, fs in groups.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_csv_table(spark: SparkSession, source: str, schema: T.StructType, target: str,
                   quarantine: str, options: dict | None = None, mode: str = "overwrite"):
    """Load ``source`` into the Parquet table ``target``; bad lines go to ``quarantine``.

    The parse runs once: parsed rows are staged next to the target, then split
    into loaded rows and quarantined raw lines, so both outputs come from the
    same parse even if a task is retried. Returns (loaded, quarantined).
    """
    parsed = read_csv_by_header(spark, source, schema, options)
    staging = f"{target.rstrip('/')}_staging_{uuid.uuid4().hex[:8]}"
    parsed.write.mode("overwrite").parquet(staging)
    staged = spark.read.parquet(staging)
    (staged.filter(F.col(CORRUPT).isNull()).select(*[f.name for f in schema.fields])
           .write.mode(mode).parquet(target))
    (staged.filter(F.col(CORRUPT).isNotNull())
           .select(F.col(CORRUPT).alias("raw_line"), "_source_file")
           .write.mode(mode).parquet(quarantine))
    _remove(spark, staging)
    return spark.read.parquet(target), spark.read.parquet(quarantine)


def _remove(spark: SparkSession, path: str):
    """Delete a folder this module created in the same run."""
    jvm, fs, p = _jvm_fs(spark, path)
    fs.delete(p, True)


TYPE_NAMES = [
    (T.IntegerType, "int"), (T.LongType, "bigint"), (T.DoubleType, "double"),
    (T.DecimalType, "double"), (T.BooleanType, "boolean"), (T.DateType, "date"),
    (T.TimestampType, "timestamp"), (T.TimestampNTZType, "timestamp"), (T.StringType, "string"),
]


def type_name(dt) -> str:
    for cls, name in TYPE_NAMES:
        if isinstance(dt, cls):
            return name
    return "string"


def infer_csv_schema(spark: SparkSession, path: str, options: dict | None = None) -> T.StructType:
    """Column types inferred by Spark from every value (sampling ratio 1)."""
    opts = {**CSV_OPTIONS, "multiLine": must_stay_whole(spark, list_data_files(spark, path)), **(options or {})}
    opts.update({"inferSchema": "true", "samplingRatio": "1.0", "preferDate": "true"})
    return spark.read.options(**opts).csv(path).schema


def csv_schema_report(spark: SparkSession, exports: dict, options: dict | None = None):
    """(table, position, column, type, nullable) for each export in ``{name: path}``.

    Inference is a distributed pass over all values of each export; only the
    resulting schema (one entry per column) reaches the driver.
    """
    rows = []
    for name, path in exports.items():
        schema = infer_csv_schema(spark, path, options)
        for i, f in enumerate(schema.fields, start=1):
            rows.append((name, i, f.name, type_name(f.dataType), True))
    out = T.StructType([T.StructField("table", T.StringType()),
                        T.StructField("position", T.IntegerType()),
                        T.StructField("column", T.StringType()),
                        T.StructField("type", T.StringType()),
                        T.StructField("nullable", T.BooleanType())])
    return spark.createDataFrame(rows, out)
