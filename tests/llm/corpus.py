"""Helpers for building small test corpora. All words and texts are synthetic."""

import random
import re
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bayflow.sources.dataset import table_path
from tests.builders import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_SCHEMA = "item_id long, text string"
LABELS_SCHEMA = "doc_id long, label int"

PYTHON_OPERATOR_PATTERN = re.compile(r"EvalPython|InPandas|InArrow")

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "document row salt entry run keeper kept whole hash words lines tokens stems traits metadata label score found "
    "fingerprint component item size count leaf epoch order identity n_tokens example conversation part odd.name"
).split()


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a DataFrame from tuples using ``schema``. Omitted trailing columns are null."""
    column_names = StructType.fromDDL(schema).names
    return make_df(spark, [dict(zip(column_names, row)) for row in rows], schema)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *[
            F.create_map(F.lit(name), F.lit(1)).alias(name)
            for name in CONFLICTING_COLUMNS
        ]
    )


def make_lexicon(syllables: str, size: int = 400) -> list[str]:
    rng = random.Random(syllables)
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(size)
    ]


WORDS = make_lexicon("ta ri mo ne ku lo shi an pe vu da gor")


def generate_text(seed: int, num_words: int, lexicon: list[str] = WORDS) -> str:
    return " ".join(random.Random(seed).choices(lexicon, k=num_words))


def collect_doc_ids(df: DataFrame) -> list[int | None]:
    return [row.doc_id for row in df.select("doc_id").orderBy("doc_id").collect()]


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "labels"):
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(sql).to_arrow_table()
