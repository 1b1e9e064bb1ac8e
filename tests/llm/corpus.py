"""Small synthetic test corpora and reference implementations of logic shared by several operators."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Hashable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.llm.tables import SCHEMAS
from statloom.runtime import local_frame

SYLLABLES = "ka lo mi ne su ta ri vo de an el ir on us the ing ver sta".split()
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "node block shard size score row identity host template passage position owner content start length".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def as_documents(texts: Iterable[str | None], first_id: int = 0) -> list[tuple]:
    return [
        (n, text, "en", f"source{n % 3}", text and len(text) or 0)
        for n, text in enumerate(texts, first_id)
    ]


def edge_case_documents() -> list[tuple]:
    """Build document rows that cover edge cases.

    Includes nulls, blanks, special characters, a very long text, exact and near-duplicate texts, shared passages
    and duplicate rows.
    """
    base = random_text(1, 400).split()
    passage = random_text(2, 60)
    texts = [
        None,
        "",
        " \t\n",
        "one",
        "Two WORDS",
        "a\x0bb\x0cc\rd e",
        "naïve ÉCOLE 東京 😀 " * 9,
        "x" * 700,
        "x" * 90,
    ]
    texts += [
        "nul\0byte " * 12,
        "it's   spaced \xa0 out \n\n\nhere <|endoftext|> ",
        random_text(3, 30_000),
    ]
    texts += [" ".join(base)] * 12
    texts += [
        " ".join([*base[:index], "edit", *base[index + 1 :]])
        for index in range(0, 400, 20)
    ]
    texts += [
        f"{random_text(seed, seed % 40)} {passage}\n{random_text(-seed - 500, 30)}"
        for seed in range(10, 40)
    ]
    rows = as_documents(
        texts + [random_text(seed, seed % 200) for seed in range(1000, 1600, 13)],
        first_id=-5,
    )
    rows += [
        (None, random_text(4, 30), None, None, None),
        (None, " ".join(base), "de", "", 1),
    ]
    rows += [(900, random_text(5, 80), None, None, 2)]
    return rows + [
        rows[-1],
        rows[14],
        (901, random_text(6, 25), "fr", "é", 0),
        (901, random_text(7, 25), "fr", "Z", 0),
    ]


def frame(
    spark: SparkSession, rows: Iterable[tuple], table_name: str = "documents"
) -> DataFrame:
    """Create a multi-partition corpus DataFrame with extra columns that collide with the operators' internal ones."""
    return (
        local_frame(spark, rows, SCHEMAS[table_name])
        .repartition(3)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("clash")))
    )


def collect_row_counts(df: DataFrame) -> Counter:
    return Counter(map(tuple, df.collect()))


def reference_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, set]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components
