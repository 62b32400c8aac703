"""Small test corpora. All words and languages are synthetic."""

import random
import re
import string
from collections import Counter

import pyarrow as pa
from pyspark.sql.functions import col, concat, lit

SYLLABLES = {
    "ka": ["ka", "ki", "mo", "na", "ra", "shi", "to", "yu", "mi", "ko"],
    "vo": ["vor", "sch", "ung", "ber", "eit", "ach", "ö", "len", "st", "ig"],
    "el": ["el", "ción", "dad", "os", "qu", "ña", "ar", "le", "pe", "ía"],
}
DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()}
)
# Internal and output column names of the operators, which input columns may collide with.
CONFLICTING_COLUMNS = (
    "score kept digest row_key bits block slot start length n word reading family node component "
    "token_ids listed part vector payload verdict fold number"
).split()
EDGE_CASE_ROWS = [
    (9001, None, "ka"),
    (9002, "", None),
    (9003, " \t\r\n\x0b\x0c ", "vo"),
    (9004, "one", "el"),
    (9005, "twice the same row", "ka"),
    (9005, "twice the same row", "ka"),
    (9005, "the same id, another text", "ka"),
    (None, "a row without an id", "ka"),
    (None, None, None),
    (-7, "É   😀 \x00 İ ſ x", None),
    (9006, "12 34 -- 56", "el"),
]


def generate_text(seed, n_words: int, lang: str = "ka") -> str:
    rng = random.Random(seed)
    word_syllables = (
        rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)) for _ in range(n_words)
    )
    return " ".join(map("".join, word_syllables))


def generate_gibberish(
    seed, n_words: int, letters: str = string.ascii_lowercase
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(n_words)
    )


def generate_multilingual_rows(n_documents: int, n_words: int = 80) -> list[tuple]:
    langs = list(SYLLABLES)
    return [
        (n, generate_text(n, n_words, langs[n % 3]), langs[n % 3])
        for n in range(n_documents)
    ]


def create_test_df(spark, rows, schema=DOCUMENT_SCHEMA, partitions=2):
    """Create a repartitioned DataFrame with null-padded rows and conflicting extra columns."""
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    extra_cols = {
        name: lit("extra") for name in CONFLICTING_COLUMNS if name not in schema.names
    }
    return spark.createDataFrame(table).repartition(partitions).withColumns(extra_cols)


def with_invalid_utf8(df):
    """Prepend an invalid UTF-8 byte to every text."""
    corrupted = concat(lit(b"\xff"), col("text").cast("binary"))
    return df.withColumn("text", corrupted.cast("string"))


def words(text: str | None, lower: bool = False) -> list[str]:
    case_map = (
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase) if lower else {}
    )
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(case_map))


def collect_row_counts(df, *columns) -> Counter:
    return Counter(map(tuple, df.select(*columns).collect()))


def brute_force_components(ids: list, is_linked) -> list[tuple]:
    """Return each row's ID, degree and minimum reachable ID by comparing all pairs."""
    nodes = range(len(ids))
    neighbours = [[] for _ in nodes]
    for node in nodes:
        for other in range(node):
            if is_linked(node, other):
                neighbours[node].append(other)
                neighbours[other].append(node)
    component_ids = {}
    for node in nodes:
        if node not in component_ids:
            visited, stack = {node}, [node]
            while stack:
                unvisited = set(neighbours[stack.pop()]) - visited
                visited |= unvisited
                stack += unvisited
            non_null_ids = [ids[other] for other in visited if ids[other] is not None]
            component_ids |= dict.fromkeys(visited, min(non_null_ids, default=None))
    return [(ids[node], len(neighbours[node]), component_ids[node]) for node in nodes]
