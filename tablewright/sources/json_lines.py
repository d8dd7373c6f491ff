"""JSON Lines held in a text column: typed parsing, fail-fast checking and quarantine.

Every function here works on a DataFrame with one JSON document per row (a
landed feed of raw lines) and parses it with ``from_json``, so parsing is a
per-row JVM expression that runs in parallel on every partition.

Rules shared by all readers:

* a line that is empty or only white space is not a record and gives no row;
* names match exactly; extra fields are ignored; single quotes are accepted;
* a value that does not fit its declared type is null, and the other fields
  of that record keep their values; a JSON string never fills a numeric
  column, nor anything but a JSON string a text column (``"NaN"`` included) and a fraction never fills an integer column;
* a line that is not one JSON object gives a row of nulls.

A line is *bad* when it is not one JSON object (``malformed``) or holds a
value that does not fit its field (``type``).  Absent fields, JSON nulls and
extra fields are not bad.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, VariantType

# Name of the struct field that holds the raw text of a record that failed to parse.
CORRUPT = "_corrupt_record"

# Java white space: a line made only of these is blank.
BLANK_LINE = r"^[ \t\n\x0B\f\r]*\z"

_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "allowSingleQuotes": "true",
    "allowNonNumericNumbers": "false",
}


def _as_struct(schema: StructType | str) -> StructType:
    if isinstance(schema, StructType):
        return schema
    return StructType.fromDDL(schema)


def _with_corrupt(schema: StructType) -> StructType:
    return StructType(list(schema.fields) + [StructField(CORRUPT, StringType(), True)])


def _all_text(schema: StructType) -> StructType:
    """The same field names, all as text: any well-formed object parses without error."""
    return StructType([StructField(f.name, StringType(), True) for f in schema.fields] + [StructField(CORRUPT, StringType(), True)])


def non_blank(line: Column | str) -> Column:
    line = F.col(line) if isinstance(line, str) else line
    return ~line.rlike(BLANK_LINE)


def one_object(value: str) -> Column:
    """Whether the line is one JSON value and nothing else: the only element of an array and the only member of an object."""
    line = F.col(value)
    element = F.json_array_length(F.concat(F.lit("["), line, F.lit("]"))) == 1
    member = F.size(F.json_object_keys(F.concat(F.lit('{"x":'), line, F.lit("}")))) == 1
    return F.coalesce(element & member, F.lit(False))


def parse_line(value: str, struct: StructType) -> tuple[Column, Column]:
    """The line's fields as a struct (nulls where a value does not fit), and whether every text field holds text."""
    # An inferred schema may name the corrupt-record field itself.
    struct = StructType([f for f in struct.fields if f.name != CORRUPT])
    text = [f.name for f in struct.fields if isinstance(f.dataType, StringType)]
    parsed = F.from_json(F.col(value), _with_corrupt(struct), _OPTIONS)
    if not text:
        return parsed, F.lit(True)
    kinds = F.from_json(F.col(value), StructType([StructField(name, VariantType(), True) for name in text]), _OPTIONS)
    is_text = {name: F.coalesce(F.schema_of_variant(kinds[name]).isin("STRING", "VOID"), F.lit(True)) for name in text}
    fields = [F.when(is_text[f.name], parsed[f.name]).alias(f.name) if f.name in is_text else parsed[f.name].alias(f.name) for f in struct.fields]
    fits = functools.reduce(lambda a, b: a & b, is_text.values())
    return F.when(parsed.isNotNull(), F.struct(*fields, parsed[CORRUPT].alias(CORRUPT))), fits


def parse_records(lines: DataFrame, schema: StructType | str, value: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Parse every non-blank line into the schema's columns plus ``_bad`` and ``_reason``.

    ``_bad`` is true for bad lines and ``_reason`` is 'malformed' or 'type'
    for them, null otherwise.  The whole parsed struct takes part in the bad
    check, so every declared field is type-checked even when later steps
    read only some of them.  Only bad lines are parsed a second time (as
    text) to tell a malformed line from a type error.
    """
    struct = _as_struct(schema)
    keep = keep or []
    parsed, fits = parse_line(value, struct)
    as_text = F.from_json(F.col(value), _all_text(struct), _OPTIONS)
    single = one_object(value)
    rows = lines.where(non_blank(value)).select(*keep, F.col(value), F.when(single, parsed).alias("_parsed"), fits.alias("_fits"))
    bad = F.col("_parsed").isNull() | F.col(f"_parsed.{CORRUPT}").isNotNull() | ~F.col("_fits")
    reason = F.when(bad, F.when(~single | as_text[CORRUPT].isNotNull(), F.lit("malformed")).otherwise(F.lit("type")))
    fields = [F.col("_parsed")[f.name].alias(f.name) for f in struct.fields]
    return rows.select(*keep, F.col(value), *fields, bad.alias("_bad"), reason.alias("_reason"))


def read_records(lines: DataFrame, schema: StructType | str, value: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Permissive read: one row per non-blank line, nulls where a value does not fit."""
    struct = _as_struct(schema)
    keep = keep or []
    parsed, _ = parse_line(value, struct)
    rows = lines.where(non_blank(value)).select(*keep, F.when(one_object(value), parsed).alias("_parsed"))
    return rows.select(*keep, *[F.col("_parsed")[f.name].alias(f.name) for f in struct.fields])


def read_records_failfast(
    lines: DataFrame,
    schema: StructType | str,
    value: str = "value",
    position: tuple[str, str] | None = None,
) -> DataFrame:
    """Read like :func:`read_records`, but any bad line aborts the job.

    The error names the line's position when ``position`` gives the names of
    its file and line-number columns.  Evaluation is lazy: the first action
    that meets a bad line fails, and no row of the result is produced.
    """
    struct = _as_struct(schema)
    keep = list(position) if position else []
    checked = parse_records(lines, struct, value, keep)
    if position:
        where = F.concat_ws(":", F.col(position[0]), F.col(position[1]).cast("string"))
    else:
        where = F.lit("?")
    message = F.concat(F.lit("bad JSON record ("), F.col("_reason"), F.lit(") at "), where)
    guard = F.when(F.col("_bad"), F.raise_error(message).cast("boolean")).otherwise(F.lit(True))
    return checked.where(guard).select(*[f.name for f in struct.fields])


def infer_schema(spark: SparkSession, lines: DataFrame, folder: str, value: str = "value") -> StructType:
    """Infer a JSON schema from every line, the way the JSON file reader does.

    The lines are landed as text files in ``folder`` (a new folder in shared
    storage) and read back with the JSON reader, whose inference pass is a
    distributed aggregate over all lines.
    """
    lines.select(F.col(value).cast("string").alias("value")).write.mode("errorifexists").text(folder)
    return spark.read.option("allowSingleQuotes", "true").json(folder).schema
