"""Helpers for building small test corpora. All text is synthetic."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at wh ing ly".split(),
    "de": "sch ein ung ich ge ver keit lich ä ü ö tz pf zu".split(),
    "es": "ción ado ue ñ ll rr os as ez í ó ja mente que".split(),
}

# Column names the operators use internally, plus one that requires quoting.
CLASHING_COLUMNS = (
    "row rank lane key item piece start length offset partition document guess rate draw copies"
    " label tokens score fingerprint text_hash kept one_stays turns written licenses shard a.b"
).split()


def generate_text(seed, words=60, lang="en"):
    rng = random.Random(f"{lang}{seed}")
    random_words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words)
    )
    return " ".join(random_words)


def make_df(spark, rows, schema, partitions=3):
    """Create a DataFrame from tuples with the given number of partitions."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table).repartition(partitions)


def documents(spark, rows, partitions=3):
    """Create a DataFrame from (doc_id, text) tuples, optionally with lang and source."""
    return make_df(
        spark, rows, "doc_id long, text string, lang string, source string", partitions
    )


def with_clashing_columns(df):
    return df.select("*", *(F.lit(name).alias(name) for name in CLASHING_COLUMNS))


def unpack_token_ids(packed_ids):
    return np.frombuffer(packed_ids, "<u4").tolist()


# Covers nulls in every column; empty, blank and very long texts; duplicate rows and a duplicate ID.
EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "en", "a"),
    (3, " \t\n", "en", "a"),
    (4, generate_text(4, words=70_000), "en", "b"),
    (5, generate_text(5), "en", "a"),
    (5, generate_text(5), "en", "a"),
    (6, generate_text(6, lang="de"), "de", None),
    (6, generate_text(7, lang="de"), None, "b"),
    (None, generate_text(8), "en", "a"),
    (None, generate_text(8), "en", "b"),
    (-(2**63), "naïve 😀  x  y\x00z <|endoftext|> İ", "en", "a"),
    (2**63 - 1, generate_text(5), "en", "b"),
]
