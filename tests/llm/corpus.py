"""Synthetic documents and vectors, and brute-force reference results for operator tests."""

import duckdb
from pyspark.sql import functions as F

from ledgerstar.session import create_small_dataframe

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Column names that the operators use internally.
CONFLICTING_COLUMNS = """bin block bucket cell component_id content copies count digest host ids kept key label
    length links n_words offset original part path position rank root score spans stored""".split()


def generate_text(rng, num_words):
    """Return a list of synthetic words, varied enough to avoid accidentally repeated n-grams."""
    syllables = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    ]


def with_conflicting_columns(df):
    """Add dummy columns that an operator must not confuse with its internal columns."""
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def documents(spark, texts):
    """Build a documents DataFrame with conflicting columns from (id, text) pairs."""
    rows = [
        (doc_id, text, None, "web", text and len(text) or 0) for doc_id, text in texts
    ]
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, DOCUMENT_SCHEMA).repartition(3)
    )


def embeddings(spark, vectors):
    """Build an embeddings DataFrame with conflicting columns from (id, vector) pairs."""
    df = create_small_dataframe(
        spark, list(vectors), "vec_id bigint, embedding array<float>"
    )
    return with_conflicting_columns(df.repartition(3))


def collect_by_key(df, key="doc_id"):
    """Collect rows into a dict by key, asserting that the key is unique."""
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def expected_components(ids, edges):
    """Compute connected components as sorted (id, degree, smallest id in component, kept) rows."""
    neighbours = {node: set() for node in ids}
    for left, right in edges:
        neighbours[left].add(right)
        neighbours[right].add(left)
    roots = {}
    for root in sorted(ids):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack += neighbours[node]
    return [
        (node, len(neighbours[node]), roots[node], node == roots[node])
        for node in sorted(ids)
    ]


def count_grouped_rows(monkeypatch, module):
    """Patch ``module.map_groups`` and return a list that records each call's input row count."""
    row_counts = []
    original_map_groups = module.map_groups

    def map_groups_spy(groups, func, ddl):
        row_counts.append(sum(row["count"] for row in groups.count().collect()))
        return original_map_groups(groups, func, ddl)

    monkeypatch.setattr(module, "map_groups", map_groups_spy)
    return row_counts


def run_sql(source_dir, table_name, query):
    """Run a DuckDB query against one Parquet source table and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {table_name} AS FROM '{source_dir}/{table_name}.parquet'"
        )
        return connection.sql(query).to_arrow_table()
