"""Reading inputs under declared schemas, writing reports, and replacing stored tables."""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.functions import parse_iso_date
from keelson.session import fresh_folder, run_together, storage_root, table_path
from keelson.sources import schemas

_DOTTED = re.compile(r"[.\s]+")
#: Whole numbers, and numbers that only a floating column can hold.
_WHOLE = r"^[+-]?[0-9]+$"
_FRACTION = r"^([+-]?([0-9]+\.[0-9]*|\.[0-9]+|[0-9]+(?=[eE]))([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)$"
#: What an absent CSV field reads as; a control character, so that no text equals it.
_ABSENT = "\u0001"
#: The whole text of a record with too few or too many fields.
_RECORD = "csv_record"


def snake_case(name: str) -> str:
    """``cost.clicks`` -> ``cost_clicks``: dotted names read as struct access in Spark SQL."""
    return _DOTTED.sub("_", name.strip()).lower()


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns in declared order, renamed to snake case and cast.

    Timestamps without a zone are cast to dates where the schema declares a date.
    """
    by_snake = {snake_case(c): c for c in df.columns}
    cols = []
    for field in schema:
        source = by_snake.get(field.name)
        if source is None:
            raise ValueError(f"input lacks column {field.name!r}; has {df.columns}")
        cols.append(F.col(f"`{source}`").cast(field.dataType).alias(field.name))
    return df.select(cols)


def read_table(spark: SparkSession, folder: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read table ``name`` of an input folder under its declared schema.

    The table is ``<folder>/<name>.parquet`` or, where that is absent, the headed CSV export
    ``<folder>/<name>.csv`` (a file or a folder of files), whose quoted text may hold line breaks.
    """
    schema = schema or schemas.BY_NAME.get(name)
    try:
        df = spark.read.parquet(table_path(folder, name))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return read_csv(spark, table_path(folder, name, "csv"), schema, multi_line=True)
    return conform(df, schema) if schema is not None else df


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             multi_line: bool = False) -> DataFrame:
    """Read a headed CSV file or folder.

    With a schema, every value of every record is checked against it first, whichever columns are used later,
    and any malformed record stops the load (``load_csv`` sets such records aside instead). Without one,
    the types follow from all values (``infer_types``). An empty field is NULL, a quoted empty one is
    empty text. Doubled quotes inside quoted fields are unescaped. Large files are split among
    tasks; ``multi_line`` reads quoted line breaks, at the price of one task for each file.
    """
    if schema is not None:
        return _strict_load(spark, path, schema, fresh_folder(storage_root(spark), "csv-load"), multi_line)
    df = _csv_reader(spark, multi_line).csv(path)
    return infer_types(df.toDF(*[snake_case(c) for c in df.columns]))


def _csv_reader(spark: SparkSession, multi_line: bool):
    return (spark.read.option("header", True).option("escape", '"').option("nullValue", _ABSENT)
            .option("multiLine", multi_line))


def _parsed(field: T.StructField) -> Column:
    """A text column as the declared type, NULL where the text is no value of it."""
    text = F.col(f"`{field.name}`")
    if isinstance(field.dataType, T.StringType):
        return text
    if isinstance(field.dataType, T.DateType):
        return parse_iso_date(text)
    value = text.try_cast(field.dataType)
    if isinstance(field.dataType, T.IntegralType):
        return F.when(text.rlike(_WHOLE), value)
    if isinstance(field.dataType, T.FractionalType):
        return F.when(text.rlike(_WHOLE) | text.rlike(_FRACTION), value)
    return value


def load_csv(spark: SparkSession, path: str, schema: T.StructType, target: str,
             multi_line: bool = False) -> tuple[DataFrame, DataFrame]:
    """Load a headed CSV export with broken records: the sound rows, and the broken records apart.

    The file is read once. A record is broken when a value is not of its column's type, a field is missing or there
    are too many. Both parts are stored in one table at ``target``, divided by ``csv_broken``. Broken records have the
    declared columns, NULL where a value is broken, and also ``csv_fields`` (all fields as written) and
    ``csv_problems``: ``column_name`` and ``bad_text`` of each broken value, NULL text for a missing field. A record
    with too many fields has one with a NULL name and the whole record.
    """
    texts = T.StructType([T.StructField(f.name, T.StringType()) for f in schema]).add(_RECORD, T.StringType())
    rows = (_csv_reader(spark, multi_line).schema(texts).option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", _RECORD).csv(path))
    # Quoted text may hold commas; the number of fields is known only for records with a wrong one.
    plain = F.regexp_replace(_RECORD, '"[^"]*"', "")
    number = F.length(plain) - F.length(F.replace(plain, F.lit(","), F.lit(""))) + 1

    def problem(name, text: Column) -> Column:
        return F.struct(F.lit(name).cast("string").alias("column_name"), text.cast("string").alias("bad_text"))

    found = [F.when(number > len(schema), problem(None, F.col(_RECORD)))]
    for i, field in enumerate(schema):
        text = F.col(f"`{field.name}`")
        found.append(F.when(number <= i, problem(field.name, F.lit(None)))
                     .when(text.isNotNull() & _parsed(field).isNull(), problem(field.name, text)))
    problems = F.filter(F.array(*found), lambda p: p.isNotNull())
    checked = rows.select(
        *[_parsed(f).alias(f.name) for f in schema], problems.alias("csv_problems"),
        F.array(*[F.col(f"`{f.name}`") for f in schema]).alias("csv_fields"))
    broken = F.size("csv_problems") > 0
    good, bad = store_divided(checked.withColumn("csv_fields", F.when(broken, F.col("csv_fields"))),
                              broken, "csv_broken", target)
    return good.select(*[f"`{f.name}`" for f in schema]), bad


def _strict_load(spark: SparkSession, path: str, schema: T.StructType, target: str, multi_line: bool) -> DataFrame:
    sound, broken = load_csv(spark, path, schema, target, multi_line)
    faults = broken.select(F.explode("csv_problems").alias("p")).select("p.*").limit(5).collect()
    if faults:
        listed = "; ".join(f"{r.column_name}: {r.bad_text!r}" for r in faults)
        raise ValueError(f"malformed records in {path}: {listed}")
    return sound


def store_divided(df: DataFrame, flag: Column, name: str, path: str) -> tuple[DataFrame, DataFrame]:
    """Write ``df`` once to ``path``, in two partitions; returns the rows where ``flag`` is false and true.

    Each part is read without the other's files.
    """
    df = df.withColumn(name, F.coalesce(flag, F.lit(False)))
    df.write.partitionBy(name).parquet(path)
    back = df.sparkSession.read.schema(df.schema).parquet(path)
    return back.where(~F.col(name)).drop(name), back.where(F.col(name)).drop(name)


def load_exports(spark: SparkSession, folder: str, root: str) -> str:
    """A folder that holds the input tables of ``folder`` as Parquet, every CSV export loaded and checked once.

    Any malformed record stops the load. Without CSV exports this is ``folder`` itself; otherwise tables that are
    Parquet already are copied beside the others.
    """
    def given(name: str) -> DataFrame | None:
        try:
            return spark.read.parquet(table_path(folder, name))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
        return None

    tables = {name: given(name) for name in schemas.BY_NAME}
    if all(df is not None for df in tables.values()):
        return folder
    loaded = fresh_folder(root, "exports")

    def load(name: str) -> None:
        if tables[name] is not None:
            tables[name].write.parquet(table_path(loaded, name))
        else:
            _strict_load(spark, table_path(folder, name, "csv"), schemas.BY_NAME[name], table_path(loaded, name), True)

    run_together({name: lambda name=name: load(name) for name in tables})
    return loaded


def infer_types(df: DataFrame) -> DataFrame:
    """Cast text columns to the narrowest type that keeps every value, found in one pass.

    Whole numbers throughout give ``bigint``; numbers of which any has a decimal point or an exponent, or is
    NaN or infinite, give ``double``; all else stays text, dates and whole numbers beyond 64 bits included.
    Missing values have no say, and a column without values stays text.
    """
    checks = []
    for i, c in enumerate(df.columns):
        value = F.col(f"`{c}`")
        whole = value.rlike(_WHOLE) & value.try_cast("bigint").isNotNull()
        checks += [F.count(value).alias(f"n{i}"), F.count_if(whole).alias(f"whole{i}"),
                   F.count_if(whole | value.rlike(_FRACTION)).alias(f"number{i}")]
    seen = df.agg(*checks).first()
    types = ["string" if not seen[f"n{i}"] or seen[f"number{i}"] < seen[f"n{i}"]
             else "bigint" if seen[f"whole{i}"] == seen[f"n{i}"] else "double"
             for i in range(len(df.columns))]
    return df.select(*[F.col(f"`{c}`").cast(t).alias(c) for c, t in zip(df.columns, types)])


def export_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as headed CSV that ``read_csv`` reads back without loss, empty text and NULL apart."""
    (df.write.mode("errorifexists").option("header", True).option("escape", '"')
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    return path


def write_csv(df: DataFrame, path: str, order_by=None, single_file: bool = False) -> str:
    """Write ``df`` as headed CSV, ordered by ``order_by``, keeping padding and quotes.

    Spark writes one file per partition; the files are in sort order by part number. Pass
    ``single_file=True`` only for results known to be small.
    """
    out = df.orderBy(*order_by) if order_by else df
    if single_file:
        out = out.coalesce(1)
    (out.write.mode("errorifexists")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", "")
        .csv(path))
    return path


def replace_table(df: DataFrame, name: str, root: str) -> DataFrame:
    """Store ``df`` as a fresh parquet table under ``root`` and name it ``name`` in the catalog.

    Each call writes a new folder, so a rerun never reads files that it is overwriting, and the name
    always refers to the latest load, in later sessions too where the catalog is a lasting one. Files of
    earlier loads stay. A table of that name whose files belong to the catalog is left alone, with an error,
    since replacing it would delete them. Returns the stored table. ``LoadHistory`` also removes old loads.
    """
    return df.sparkSession.read.parquet(_store_as(df, name, root))


def _store_as(df: DataFrame, name: str, root: str) -> str:
    spark = df.sparkSession
    target = f"{spark.catalog.currentDatabase()}.{name}"
    if spark.catalog.tableExists(target) and spark.catalog.getTable(target).tableType == "MANAGED":
        raise ValueError(f"{target} is a managed table; drop or rename it first")
    path = fresh_folder(root, name)
    df.write.mode("overwrite").format("parquet").option("path", path).saveAsTable(target)
    return path


class LoadHistory:
    """The loads that a running job makes of one stored table.

    Each load replaces the table ``name``. The ``keep`` loads before the current one stay readable, for readers that
    started on them; the files of older ones are removed. Only folders that this object wrote itself are ever removed.
    """

    def __init__(self, spark: SparkSession, name: str, root: str, keep: int = 2):
        self.spark, self.name, self.root, self.keep = spark, name, root, keep
        self.paths: list[str] = []

    def replace(self, df: DataFrame) -> DataFrame:
        """Make ``df`` the current load and expire the oldest; returns the stored table."""
        self.paths.append(_store_as(df, self.name, self.root))
        if len(self.paths) > self.keep + 1:
            path, files = self._files(self.paths[-self.keep - 2])
            files.delete(path, True)
        return self.spark.read.parquet(self.paths[-1])

    def readable(self) -> list[bool]:
        """For each load, in order, whether its files are there."""
        return [files.exists(path) for path, files in map(self._files, self.paths)]

    def _files(self, folder: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
        return path, path.getFileSystem(self.spark._jsc.hadoopConfiguration())
