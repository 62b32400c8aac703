"""Extract per-page text from PDF files."""

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_size,
    coalesce,
    col,
    contains,
    lit,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    split,
    startswith,
    transform,
    translate,
    udf,
    when,
)
from pyspark.sql.types import ArrayType, StringType

from lotledger.functions.logic import evaluate_once, first_matching_rule

# Maps a column of file bytes to an array of page texts, or null if the file cannot be decoded.
Decoder = Callable[[Column], Column]

_STREAM_START = r"stream(?<!endstream)\r?\n"
_TEXT_OPERATOR_PATTERN = r"(?s)\(((?:[^\\)]++|\\.)*+)\)\s*+Tj"
_ENCODED_STREAM = r"/Filter[^()]*?>>\s*+stream\r?\n"
# Spark decodes Latin-1 but not Windows-1252, and the two differ only in these bytes.
_CP1252_BYTES = bytes(
    b for b in range(0x80, 0xA0) if bytes([b]).decode("cp1252", "ignore")
)


def is_damaged(content: Column | str) -> Column:
    """Return whether the file lacks the PDF header or EOF marker, as after a failed download."""
    return ~(startswith(content, lit(b"%PDF-")) & contains(content, lit(b"%%EOF")))


def plain_pdf_pages(content: Column) -> Column:
    """Decode the portal's certificates without leaving the JVM.

    They have one uncompressed content stream per page, stored in page order, and one
    Windows-1252 string per line. Use ``python_decoder`` for other kinds of PDF.
    """

    def extract_page_text(stream: Column) -> Column:
        lines = regexp_extract_all(stream, lit(_TEXT_OPERATOR_PATTERN), 1)
        return regexp_replace(
            array_join(array_append(lines, ""), "\n"), r"\\([\\()])", "$1"
        )

    def decode_cp1252(text: Column) -> Column:
        chars = (_CP1252_BYTES.decode(encoding) for encoding in ("latin-1", "cp1252"))
        return when(text.rlike(r"[\x80-\x9f]"), translate(text, *chars)).otherwise(text)

    source = F.decode(content, "ISO-8859-1")
    streams = F.filter(split(source, _STREAM_START), lambda _, index: index > 0)
    is_encoded = contains(content, lit(b"/Filter")) & source.rlike(_ENCODED_STREAM)
    return when(
        ~is_encoded, transform(transform(streams, extract_page_text), decode_cp1252)
    )


def python_decoder(decode: Callable[[bytes], list[str]]) -> Decoder:
    """Wrap any Python PDF parser as a decoder UDF that returns null if the parser raises."""

    def decode_pages(content: bytes | None) -> list[str] | None:
        if content is None:
            return None
        try:
            return list(decode(bytes(content)))
        except Exception as error:
            logging.getLogger(__name__).warning(
                "cannot decode a certificate: %s", error
            )
            return None

    return udf(decode_pages, ArrayType(StringType()), useArrow=True)


def decode_documents(files: DataFrame, decode: Decoder = plain_pdf_pages) -> DataFrame:
    """Replace ``file_bytes`` with ``pages`` (the text of each page) and ``failure``.

    ``failure`` is null, ``damaged`` or ``undecodable``. Damaged files never reach the decoder.
    """
    damaged = is_damaged("file_bytes")
    failure = first_matching_rule(
        {"damaged": damaged, "undecodable": coalesce(array_size("pages"), lit(0)) == 0}
    )
    pages = evaluate_once(decode(when(~damaged, col("file_bytes"))))
    return (
        files.withColumn("pages", pages)
        .withColumn("failure", failure)
        .drop("file_bytes")
    )


def extract_document_pages(
    files: DataFrame, decode: Decoder = plain_pdf_pages
) -> DataFrame:
    """Return one row per page, numbered from 1. A failed file yields one row with ``page_no`` 0."""
    pages = decode_documents(files, decode).select(
        "*", posexplode_outer("pages").alias("page_no", "page_text")
    )
    return pages.withColumn("page_no", coalesce(col("page_no") + 1, lit(0))).drop(
        "pages"
    )
