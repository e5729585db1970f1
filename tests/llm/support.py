"""Helpers for building small test corpora. All generated text is synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import create_map, lit

from logtally.llm.corpus import TABLE_SCHEMAS
from tests.support import make_arrow_table, make_df

# Column names that the operators use internally.
CLASHING_COLUMNS = """key row group node component component_id fingerprint size count lines removed stays score predicted
    known toxic term weight rate copies target draw bin ticket ids start offset shingles position content payload
    host path rule label verdict gram text_hash carried best leaks col""".split()


def with_clashing_columns(df):
    extra_cols = {
        name: lit(f"extra {name}")
        for name in CLASHING_COLUMNS
        if name not in df.columns
    }
    return df.withColumns(
        {**extra_cols, "a.map": create_map(lit("unhashable"), lit(1))}
    )


def make_docs_df(spark, data, schema="doc_id bigint, text string"):
    """Build a multi-partition documents DataFrame with extra columns that must not affect any operator."""
    return with_clashing_columns(make_df(spark, schema, list(data)).repartition(3))


class WordGenerator(random.Random):
    """Generate random words from an alphabet."""

    def words(self, n, letters="abcdefghijklmnop"):
        return ["".join(self.choices(letters, k=self.randint(3, 8))) for _ in range(n)]

    def text(self, n, letters="abcdefghijklmnop"):
        return " ".join(self.words(n, letters))


def sort_rows(data):
    """Sorted as ``tests.support.rows`` sorts."""
    return sorted(data, key=lambda row: [(value is not None, value) for value in row])


def write_corpus(folder, **tables):
    """Write a corpus to ``folder`` as Parquet files; omitted tables are written empty."""
    for name, columns in TABLE_SCHEMAS.items():
        table = make_arrow_table(
            ", ".join(map(" ".join, columns.items())), tables.get(name, [])
        )
        pq.write_table(
            table.append_column("key", pa.nulls(len(table), pa.string())),
            folder / f"{name}.parquet",
        )
    return str(folder)


def read_sample(sample_dir, name):
    return pq.read_table(f"{sample_dir}/{name}.parquet").to_pylist()
