"""Helpers for building small test corpora. All text is synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickglow.llm.tables import SCHEMAS

# Synthetic languages, each with a distinct set of syllables.
SYLLABLES = {
    "north": "ka ri mo tu len sha vik dor",
    "south": "bé lou qui zan ño fa gué pe",
    "east": "жи во да ну ст ры ко ля",
}

# Column names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMNS = [
    "_record",
    "_key",
    "_SOURCE",
    "_lane",
    "_position",
    "_run",
    "_stratum",
    "node",
    "a.b",
]


def generate_text(n_words, seed, lang="north"):
    rng = random.Random(seed)
    syllables = SYLLABLES[lang].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def make_edge_case_texts():
    return [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "two Words",
        "1234 5678 !!!",
        "no break here \x1c \x00 🙂🙂 é",
        "same line\nsame line\n\n \nsame line\r\nother",
        generate_text(20_000, "long"),
        "z" * 30_000,
    ]


def make_document_rows(texts, lang="north", source="web"):
    return [
        (n, text, lang, source, text and len(text) or 0) for n, text in enumerate(texts)
    ]


def make_edge_case_rows():
    """Build rows with edge-case texts, nulls in each column, a duplicate, and an id with two texts."""
    rows = make_document_rows(make_edge_case_texts())
    plain_text = generate_text(40, "plain")
    return [
        *rows,
        (100, plain_text, None, None, None),
        (100, plain_text, None, None, None),
        (100, generate_text(40, "other"), "north", "books", 1),
        (None, generate_text(40, "nameless"), "north", "books", 1),
    ]


def make_arrow_table(rows, table_name="documents"):
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(spark, rows, table_name="documents"):
    return spark.createDataFrame(make_arrow_table(rows, table_name))


def with_conflicting_columns(df, *output_columns):
    """Add ``CONFLICTING_COLUMNS`` and prefill an operator's output columns with stale values."""
    return df.withColumns(
        {name: lit("mine") for name in [*CONFLICTING_COLUMNS, *output_columns]}
    )


def assert_conflicting_columns_preserved(rows):
    assert all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)


def write_corpus(data_dir, **tables):
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(tables.get(name, []), name), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def read_rows(data_dir, table_name="documents"):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def uses_python_udf(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node_name in plan for node_name in ("EvalPython", "InPandas", "InArrow"))
