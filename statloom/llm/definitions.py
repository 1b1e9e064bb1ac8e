"""Reference SQL for the job results, written in the DuckDB dialect against views named after the corpus tables."""

from __future__ import annotations

from importlib import resources


def load_corpus_sql(name: str) -> str:
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
