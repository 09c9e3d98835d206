import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from darlake.llm.corpus import read_corpus_table
from darlake.session import stage
from tests.llm.corpora import make_edge_case_documents, generate_text

TABLES = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "n_chars": "int64",
        "row": "string",
    },
    "labels": {"doc_id": "int64", "quality": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
}


def write(output_dir, **tables):
    for name, columns in TABLES.items():
        rows = [dict(zip(columns, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    clean = [
        (i, f"{generate_text(i, 60 + i)}\n{generate_text(999, 10)}") for i in range(60)
    ]
    # Synthetic low-quality documents.
    low_quality = [
        (100 + i, generate_text(100 + i, 80).replace(" ", "$$$ ")) for i in range(40)
    ]
    exact_duplicate = (200, clean[1][1])
    near_duplicate = (
        201,
        generate_text(59, 119).replace(" ", "\n", 1).replace("a ", "a\n"),
    )
    contaminated = (202, f"{generate_text(202, 60)} {generate_text(500, 12)}")
    corpus_dir = write(
        tmp_path,
        documents=[
            *clean,
            *low_quality,
            exact_duplicate,
            near_duplicate,
            contaminated,
            *make_edge_case_documents(),
        ],
        labels=[(doc_id, int(doc_id < 100)) for doc_id, _ in clean + low_quality],
        benchmark=[(1, generate_text(500, 12))],
    )

    docs_df = read_corpus_table(spark, corpus_dir, "documents")
    schema = docs_df.schema
    expected_ids = {*range(60), *range(100, 140), 200, 201, 202}
    for (_, transform), dropped_ids in zip(
        corpus_pipeline.STAGES, [range(100, 140), [200], [201], [202], []], strict=True
    ):
        assert docs_df.schema == schema
        stage_input_df, docs_df = docs_df, stage(transform(spark, docs_df, corpus_dir))
        expected_ids -= set(dropped_ids)
        assert {
            row.doc_id for row in docs_df.filter("doc_id < 9000").collect()
        } == expected_ids
    docs_by_id = {
        row.doc_id: (row.text, row.n_chars) for row in stage_input_df.collect()
    }
    assert docs_by_id[0][0] == clean[0][1] and docs_by_id[1] == (
        generate_text(1, 61),
        len(generate_text(1, 61)),
    )
    assert stage_input_df.filter("doc_id = 9006").count() == 1


def test_empty_tables(spark, tmp_path):
    assert not corpus_pipeline.run(spark, write(tmp_path)).collect()
