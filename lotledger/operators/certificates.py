"""Parse assessment certificate paths and extract assessed totals from certificate text."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    floor,
    isnull,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    right,
    sha2,
    size,
    sort_array,
    struct,
    substring_index,
    unhex,
    when,
)

from lotledger.domain import LOT_KEY, PERIOD_KEY
from lotledger.functions.logic import any_of, first_matching_rule
from lotledger.functions.numbers import as_integer, regexp_extract_or_null
from lotledger.operators.groups import apply_per_group
from lotledger.operators.rows import with_parsed_columns
from lotledger.sources.pdf import Decoder, decode_documents, is_damaged, plain_pdf_pages

DOCUMENT_KEY = [*LOT_KEY, "file_name"]

# An assessment is a label with the semester and year, followed by the amount.
_ASSESSMENT_LABEL_PATTERN = (
    r"AVAL[ÚU]O TOTAL al (primer|segundo) semestre de ([0-9]{4})"
)
ASSESSMENT_PATTERN = rf"(?U){_ASSESSMENT_LABEL_PATTERN}\s*:\$\s*([0-9.,]+)"
# File naming convention for downloaded certificates.
_FILE_NAME_PREFIX = "certificado_aval_ant_"
_FILE_NAME_PATTERN = rf"^{_FILE_NAME_PREFIX}([0-9]{{4}})_([12])"

_ASSESSMENT_LABEL_LENGTH = len("AVALUO TOTAL al segundo semestre de 2024")
_PAGES_PER_CHUNK = 1000


def is_pdf() -> Column:
    """Return whether the file path ends in ``.pdf``."""
    return col("file_path").endswith(".pdf")


def parse_path_key() -> dict[str, Column]:
    """Parse the property key from the partition directories in the file path."""
    path = concat(lit("/"), "file_path")
    return {
        name: as_integer(regexp_extract(path, f"/{name}=([^/]*)/", 1))
        for name in LOT_KEY
    }


def parse_file_name_period() -> dict[str, Column]:
    """Parse the tax year and semester from the file name."""
    file_name = substring_index("file_path", "/", -1)
    return {
        name: regexp_extract_or_null(file_name, _FILE_NAME_PATTERN, group).cast("int")
        for group, name in enumerate(PERIOD_KEY, 1)
    }


def canonical_path() -> Column:
    """Build the expected certificate path for a property and period; null if either is incomplete."""
    directory_parts = (
        part for name in LOT_KEY for part in (lit(f"{name}="), col(name), lit("/"))
    )
    return concat(
        *directory_parts,
        lit(_FILE_NAME_PREFIX),
        "tax_year",
        lit("_"),
        "semester",
        lit(".pdf"),
    )


def certificate_pdfs(files: DataFrame) -> DataFrame:
    """Filter to ``.pdf`` files and add the property key parsed from each path, if any."""
    return with_parsed_columns(files.filter(is_pdf()), parse_path_key())


def has_missing_key() -> Column:
    """Return whether any property key column parsed from the certificate's path is null."""
    return any_of(map(isnull, LOT_KEY))


def with_file_metadata(pdfs: DataFrame) -> DataFrame:
    """Add the period parsed from the file name, the file size and an ``is_damaged`` flag."""
    return pdfs.withColumns(
        {
            **parse_file_name_period(),
            "n_bytes": length("file_bytes").cast("bigint"),
            "is_damaged": is_damaged("file_bytes"),
        }
    )


def build_inventory(pdfs: DataFrame) -> DataFrame:
    """Return each file's metadata and number of exact copies, shuffling digests instead of contents."""
    columns = [
        "file_path",
        *LOT_KEY,
        *PERIOD_KEY,
        "n_bytes",
        "modified_at",
        "is_damaged",
    ]
    return apply_per_group(
        with_file_metadata(pdfs).select(
            *columns, unhex(sha2("file_bytes", 256)).alias("digest")
        ),
        ["digest"],
        lambda files, aggregator: aggregator.aggregate(files, n_copies=count("*")),
    ).drop("digest")


def assemble_text(
    pages: DataFrame, document_key: Sequence[str] = DOCUMENT_KEY
) -> DataFrame:
    """Concatenate each document's deduplicated pages in order into ``text`` and count ``n_pages``."""
    sorted_pages = sort_array(collect_set(struct("page_no", "page_text")))
    return pages.groupBy(*document_key).agg(
        size(sorted_pages).alias("n_pages"),
        array_join(sorted_pages["page_text"], "").alias("text"),
    )


def extract_assessments(documents: DataFrame) -> DataFrame:
    """Replace ``text`` with the period and ``amount`` of its first assessment, and a ``status``.

    Both ``.`` and ``,`` are stripped from the amount, since certificates state whole pesos.
    """
    matched = documents.withColumn(
        "text", regexp_extract("text", ASSESSMENT_PATTERN, 0)
    )
    semester_name, year, amount = (
        regexp_extract_or_null("text", ASSESSMENT_PATTERN, group) for group in (1, 2, 3)
    )
    parsed_columns = {
        "tax_year": year.cast("int"),
        "semester": (semester_name == "segundo").cast("int") + 1,
        "amount": as_integer(regexp_replace(amount, "[.,]", "")),
    }
    failure_rules = {"no_statement": isnull("tax_year"), "bad_amount": isnull("amount")}
    parsed = with_parsed_columns(matched, parsed_columns).drop("text")
    return parsed.withColumn("status", first_matching_rule(failure_rules, "ok"))


def condense_text(text: Column) -> Column:
    """Shorten text so that it yields the same first assessment whatever precedes or follows it.

    The whole text is searched. The result keeps the prefix, which may complete an assessment
    started earlier, followed by the first assessment or else the suffix, which may start one.
    """
    prefix = regexp_extract(
        text, rf"(?sU)\A.{{0,{_ASSESSMENT_LABEL_LENGTH}}}[\s:$0-9.,]*", 0
    )
    assessment = regexp_extract_or_null(
        text, rf"(?sU){_ASSESSMENT_LABEL_PATTERN}(?:\s*:\$\s*[0-9.,]+.?|[\s:$]*\z)", 0
    )
    assessment_or_suffix = coalesce(
        assessment, right(text, lit(_ASSESSMENT_LABEL_LENGTH))
    )
    return when(prefix == text, text).otherwise(
        concat(prefix, lit("|"), assessment_or_suffix)
    )


def _assemble_text_in_chunks(pages: DataFrame) -> DataFrame:
    """Like ``assemble_text``, but condense each chunk of pages before concatenating the chunks."""
    chunked_pages = pages.withColumn("run", floor(col("page_no") / _PAGES_PER_CHUNK))
    chunks = assemble_text(chunked_pages, [*DOCUMENT_KEY, "run"]).withColumn(
        "text", condense_text(col("text"))
    )
    sorted_chunks = sort_array(collect_list(struct("run", "text")))
    return chunks.groupBy(*DOCUMENT_KEY).agg(
        F.sum("n_pages").cast("int").alias("n_pages"),
        array_join(sorted_chunks["text"], "").alias("text"),
    )


def extract_from_pages(pages: DataFrame) -> DataFrame:
    """Extract each document's first assessment from a page table; an assessment may span pages.

    All text is searched in chunks, so no task has to hold a very long document in memory.
    """
    documents = _assemble_text_in_chunks(pages)
    return extract_assessments(documents).select(
        *DOCUMENT_KEY, "n_pages", "status", *PERIOD_KEY, "amount"
    )


def extract_from_files(
    pdfs: DataFrame, decoder: Decoder = plain_pdf_pages
) -> DataFrame:
    """Extract each PDF's first assessment; ``status`` is ``ok`` or the failure reason."""
    documents = decode_documents(pdfs, decoder).withColumn(
        "text", coalesce(array_join("pages", ""), lit(""))
    )
    status = coalesce(when(has_missing_key(), "keyless"), "failure", "status").alias(
        "status"
    )
    extracted = extract_assessments(documents)
    return extracted.select(
        "file_path", "modified_at", *LOT_KEY, status, *PERIOD_KEY, "amount"
    )


def has_assessment() -> Column:
    """Return whether an assessment was successfully extracted from the document."""
    return col("status") == "ok"


def rejected_documents(extracted: DataFrame) -> DataFrame:
    """Return the documents that failed extraction, with the ``reason``."""
    return (
        extracted.filter(~has_assessment())
        .drop(*PERIOD_KEY, "amount")
        .withColumnRenamed("status", "reason")
    )
