from collections import Counter

import pytest

import corpus_pipeline
from statloom.llm import jobs
from statloom.llm.tables import DOCUMENT_COLUMNS, SCHEMAS
from statloom.runtime import local_frame
from statloom.sources.store import ResultStore
from tests.llm.corpus import (
    as_documents,
    edge_case_documents,
    frame,
    random_text,
    collect_row_counts,
    split_words,
)
from tests.llm.test_packing import reference_chunks

COLUMNS = {
    jobs.page_main_text: "page_id bigint, url string, text string, n_chars bigint",
    jobs.toxicity_severity: (
        "doc_id bigint, expected_severity double, grade int, toxic_probability double, toxic boolean"
    ),
    jobs.fertility_quality: (
        "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
        "n_repeat_words bigint, base_failed boolean, kept boolean, fault string, script string, "
        "chars_per_token double, byte_fallback_share double, relative_entropy double, token_entropy double"
    ),
    jobs.licence_scan: "doc_id bigint, licence string, dice double, licences array<string>",
    jobs.embedding_duplicates: "vec_id bigint, n_links bigint, component_id bigint, kept boolean",
    jobs.source_mix: "doc_id bigint, size bigint, source_size bigint, target double, taken bigint",
    jobs.warc_round_trip: (
        "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"
    ),
    jobs.sequence_packing: (
        "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint"
    ),
    jobs.repeated_passages: "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string",
    jobs.simhash_duplicates: "doc_id bigint, fingerprint string, component_id bigint",
    corpus_pipeline.run: (
        "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, ids binary, sequence_id bigint, "
        "offset bigint"
    ),
}


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for name, schema in SCHEMAS.items():
        local_frame(spark, [], schema).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("job", COLUMNS, ids=lambda job: job.__name__)
def test_empty_input_returns_no_rows_with_expected_schema(spark, empty_tables, job):
    result_df = job(spark, empty_tables)
    assert (
        ", ".join(map(" ".join, result_df.dtypes)) == COLUMNS[job]
        and result_df.collect() == []
    )


@pytest.mark.parametrize(
    "stage", dict(corpus_pipeline.STAGES).values(), ids=dict(corpus_pipeline.STAGES)
)
def test_stage_ignores_extra_columns_and_row_order(spark, empty_tables, stage):
    rows = edge_case_documents()
    expected = stage(
        spark, local_frame(spark, rows[::-1], SCHEMAS["documents"]), empty_tables
    )
    actual = stage(spark, frame(spark, rows), empty_tables)
    assert (
        actual.columns == expected.columns
        and collect_row_counts(actual) == collect_row_counts(expected) != Counter()
    )


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    # "zork" is a placeholder for a toxic term.
    rows = edge_case_documents() + as_documents(
        (random_text(n, 60) + " zork" * (n % 2 * 3) for n in range(2000, 2100)), 2000
    )
    frame(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    frame(spark, [(n, n % 2) for n in range(2000, 2060)], "labels").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    packed = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").collect()
    stage_dfs = [
        ResultStore(spark, f"{tmp_path}/out").read(name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(tuple(df.columns) == DOCUMENT_COLUMNS for df in stage_dfs)
    non_toxic, deduplicated, trimmed, mixed = (
        list(map(tuple, df.collect())) for df in stage_dfs
    )

    assert Counter(non_toxic) == Counter(
        row for row in rows if "zork" not in (row[1] or "")
    )
    assert set(deduplicated) < set(non_toxic) and len(
        {row[1] for row in deduplicated}
    ) == len(deduplicated)
    assert {row[0] for row in trimmed} >= set(range(2000, 2100, 2))
    passage = random_text(2, 60)
    assert [
        sum(passage in (row[1] or "") for row in docs) > 1
        for docs in (deduplicated, trimmed)
    ] == [True, False]
    assert all(row[4] == len(row[1]) for row in trimmed + mixed if row[1] is not None)

    before, after = (
        Counter(row[3] for row in docs for _ in split_words(row[1]))
        for docs in (trimmed, mixed)
    )
    assert before != after and abs(before.total() - after.total()) <= len(before)
    assert all(after[source] <= 3 * before[source] for source in after)
    expected_chunks = Counter(
        (row[0], start, ids)
        for row in mixed
        for start, ids in reference_chunks(row[1], 1024)
    )
    assert (
        Counter((row.doc_id, row.start, bytes(row.ids)) for row in packed)
        == expected_chunks
    )
