"""Read and write JSON indexes: objects that map keys to records."""

from enum import StrEnum

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count,
    create_map,
    explode,
    flatten,
    from_json,
    get,
    lit,
    make_valid_utf8,
    map_contains_key,
    map_entries,
    map_values,
    posexplode,
    regexp_replace,
    schema_of_variant,
    size,
    split,
    struct,
    to_json,
    transform,
    when,
    zeroifnull,
    zip_with,
)
from pyspark.sql.types import DataType, StringType, StructField, StructType, VariantType

from lotledger.functions.logic import evaluate_once
from lotledger.functions.text import is_blank
from lotledger.session import materialize
from lotledger.sources.files import BLOCK_BYTES
from lotledger.sources.json_blocks import MAX_TEXT_BYTES, find_blocks, read_blocks
from lotledger.sources.listing import list_documents
from lotledger.sources.snapshots import write_lines

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING = r'"(?:[^"\\]++|\\.)*+"'
# Matches from the end of the previous match to the next NaN outside a string.
_UP_TO_BARE_NAN = rf'(?s)\G((?:{_STRING}|[^"N]++)*+)NaN'
_END_SENTINEL = "end of document"
_NOT_AN_OBJECT = "not_a_json_object"
# The success marker and checksum files that Hadoop writes alongside its output.
_METADATA_FILE_PATTERN = r"(\A|/)(_SUCCESS|\.[^/]+\.crc)\z"


class Layout(StrEnum):
    """File layout: one object per line, one object per file, or inferred from the file name.

    With ``BY_NAME``, only files ending in ``.jsonl`` are treated as line-delimited.
    """

    BY_NAME = "by_name"
    LINES = "lines"
    WHOLE = "whole"

    def by_line(self, path_col: str) -> Column:
        """Return whether the file named in ``path_col`` is line-delimited."""
        return (
            col(path_col).endswith(".jsonl")
            if self == "by_name"
            else lit(self == "lines")
        )


class DuplicateKeyError(ValueError):
    """Raised when an index cannot be written because multiple rows share a key."""


def write_keyed_json(
    df: DataFrame, key: str, path: str, key_counts: DataFrame | None = None
) -> str:
    """Write ``.jsonl`` files with one ``{key: {other columns}}`` per line and return their folder.

    Missing values are written as null and non-ASCII text stays unescaped. If a key is duplicated,
    nothing is written and ``DuplicateKeyError`` is raised. Pass ``key_counts`` (``n_rows`` per key)
    if the counts have already been computed.
    """
    key_counts = (
        df.groupBy(key).agg(count("*").alias("n_rows"))
        if key_counts is None
        else key_counts
    )
    duplicate = key_counts.filter(col("n_rows") > 1).first()
    if duplicate is not None:
        raise DuplicateKeyError(
            f"{key} {duplicate[key]!r} names {duplicate.n_rows} rows"
        )
    record = struct(*[name for name in df.columns if name != key])
    entry = to_json(create_map(key, record), {"ignoreNullFields": "false"})
    return write_lines(df.select(entry), path, ".jsonl")


def _replace_nan_with_null(document: Column) -> Column:
    replaced = regexp_replace(document, _UP_TO_BARE_NAN, "$1null")
    return when(document.contains("NaN"), replaced).otherwise(document)


def _parse_members(document: Column) -> Column:
    """Parse a JSON object into ordered (``key``, ``value`` text, ``is_object``) structs.

    Returns null if the document is not a valid JSON object.

    ``from_json`` returns both strings and objects as text, and stops at the first complete value.
    The document is therefore parsed again, with all strings emptied, as the first element of an
    array. This reveals value types and trailing text, and no data can collide with the sentinel
    that ends the array.
    """
    text = _replace_nan_with_null(document)
    masked_text = regexp_replace(text, f"(?s){_STRING}", '""')
    array_text = concat(lit("["), masked_text, lit(f',{{"{_END_SENTINEL}":null}}]'))
    parse_results = struct(
        map_entries(from_json(text, "map<string,string>", _STRICT_JSON)).alias(
            "members"
        ),
        from_json(array_text, "array<map<string,string>>", _STRICT_JSON).alias("items"),
    )

    def with_object_flag(member: Column, masked_value: Column) -> Column:
        return member.withField("is_object", masked_value.startswith("{"))

    def validate_members(parsed: Column) -> Column:
        items = parsed["items"]
        is_valid = (size(items) == 2) & map_contains_key(get(items, 1), _END_SENTINEL)
        return when(
            is_valid,
            zip_with(parsed["members"], map_values(get(items, 0)), with_object_flag),
        )

    return transform(array(parse_results), validate_members)[0]


def _with_typed_value(entries: DataFrame, value_type: DataType) -> DataFrame:
    """Convert ``value`` from JSON text. Missing or wrongly typed struct fields become null."""
    if not isinstance(value_type, StructType):
        return entries.withColumn("value", col("value").try_cast(value_type))
    # A string field would coerce a number or an object to text; a variant preserves the type.
    string_fields = {
        field.name for field in value_type if isinstance(field.dataType, StringType)
    }
    variant_schema = StructType(
        [
            StructField(f.name, VariantType()) if f.name in string_fields else f
            for f in value_type
        ]
    )

    def validate_field(name: str) -> Column:
        field = col("value")[name]
        if name in string_fields:
            field = when(schema_of_variant(field) == "STRING", field.cast("string"))
        return field.alias(name)

    record = when(col("is_object"), col("value"))
    parsed = entries.withColumn(
        "value", evaluate_once(from_json(record, variant_schema))
    )
    return parsed.withColumn("value", struct(*map(validate_field, value_type.names)))


def split_index_files(
    files: DataFrame, value_type: DataType, layout: Layout = Layout.BY_NAME
) -> tuple[DataFrame, DataFrame]:
    """Parse a DataFrame of whole index files (``file_name``, ``json_text``) without a shuffle.

    An unquoted ``NaN`` is read as null. Returns the entries (``file_name``, ``entry_no``, ``key``,
    ``value``), including duplicate keys, and the lines or files that are not valid JSON objects.
    """
    lines = F.filter(split("json_text", "\n"), lambda line: ~is_blank(line))
    documents = when(Layout(layout).by_line("file_name"), lines).otherwise(
        array("json_text")
    )
    members = flatten(array_compact(transform(documents, _parse_members)))
    source_cols = files.drop("json_text").columns
    entries = files.select(
        *source_cols, posexplode(members).alias("position", "member")
    ).select(
        *source_cols, (col("position") + 1).cast("bigint").alias("entry_no"), "member.*"
    )
    invalid = files.select("file_name", explode(documents).alias("json_text")).filter(
        _parse_members(col("json_text")).isNull()
    )
    return (
        _with_typed_value(entries, value_type).drop("is_object"),
        invalid.withColumn("reason", lit(_NOT_AN_OBJECT)),
    )


def split_index_folder(
    spark: SparkSession,
    path: str,
    value_type: DataType,
    layout: Layout = Layout.BY_NAME,
    block_bytes: int = BLOCK_BYTES,
    longest_text: int = MAX_TEXT_BYTES,
) -> tuple[DataFrame, DataFrame]:
    """Parse a folder like ``split_index_files``, with ``file_name`` relative to the folder.

    Every file is read regardless of name, except Hadoop's ``_SUCCESS`` and ``.*.crc``. Files of
    either layout are read in parallel blocks, and entries are numbered from the per-block counts,
    so a single object can hold an entire national roll.

    An object that is malformed anywhere yields no entries. It is rejected with its text, or with
    only its file name if the text exceeds ``longest_text`` bytes. Files that ``find_blocks`` flags
    with a fault are also rejected by name only.
    """

    def parse_blocks(blocks_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        text = make_valid_utf8(col("file_bytes").cast("string")).alias("json_text")
        file_name = col("file_path").alias("file_name")
        texts = read_blocks(blocks_df, path).select(file_name, "offset", text)
        return split_index_files(texts, value_type, layout)

    listing = list_documents(spark, path, "*").filter(
        ~col("file_path").rlike(_METADATA_FILE_PATTERN)
    )
    by_line = Layout(layout).by_line("file_path")
    blocks = materialize(find_blocks(listing, path, by_line, block_bytes, longest_text))
    readable = blocks.filter("fault IS NULL")
    block_key = ["file_path", "offset"]
    entries = materialize(
        parse_blocks(readable)[0].withColumnRenamed("file_name", "file_path")
    )
    running_total = F.sum("count").over(
        Window.partitionBy("file_path").orderBy("offset")
    )
    counts = materialize(
        entries.groupBy(*block_key)
        .count()
        .withColumn("before", running_total - col("count"))
    )

    # A non-empty object is valid if and only if each of its blocks is valid and has a member.
    empty_blocks = readable.filter("NOT by_line").join(counts, block_key, "anti")
    suspect_files = empty_blocks.withColumns(
        {"offset": lit(0), "end": col("length")}
    ).distinct()
    within_limit = col("length") <= longest_text
    _, invalid = parse_blocks(
        readable.filter("by_line").unionByName(suspect_files.filter(within_limit))
    )
    unreadable = blocks.dropna(subset="fault").unionByName(
        suspect_files.filter(~within_limit)
    )
    rejected_files = unreadable.select(
        "file_path", lit(None), coalesce("fault", lit(_NOT_AN_OBJECT))
    )

    valid_entries = entries.join(
        materialize(suspect_files.select("file_path")), "file_path", "anti"
    )
    numbered = valid_entries.join(
        counts.filter("before > 0"), block_key, "left"
    ).select(
        col("file_path").alias("file_name"),
        (col("entry_no") + zeroifnull("before")).alias("entry_no"),
        "key",
        "value",
    )
    return numbered, invalid.union(rejected_files.distinct())


def read_keyed_json(
    spark: SparkSession,
    path: str,
    value_type: DataType,
    layout: Layout = Layout.BY_NAME,
) -> DataFrame:
    """Read a folder of keyed JSON as ``file_name``, ``entry_no``, ``key`` and ``value``."""
    entries, _ = split_index_folder(spark, path, value_type, layout)
    return entries


def read_export(spark: SparkSession, folder: str, value_type: DataType) -> DataFrame:
    """Read ``write_keyed_json`` output as ``key`` and ``value`` in a single JVM-only scan."""
    lines = spark.read.text(folder).select(
        "_metadata.file_name", col("value").alias("json_text")
    )
    entries, _ = split_index_files(lines, value_type, Layout.WHOLE)
    return entries.select("key", "value")
