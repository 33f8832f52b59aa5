import shutil

import corpus_pipeline
from farehouse import llm
from farehouse.cli import build_parser, find_jobs
from farehouse.storage.scratch import materialize
from tests.llm.corpus import make_documents_df, read_rows, write_documents
from tests.support import read_input_rows, collect_sorted


def test_each_stage_removes_only_expected_content(spark, sample_dir):
    quality_by_id = {
        row["doc_id"]: row["quality"] for row in read_input_rows(sample_dir, "labels")
    }
    labeled_texts = [
        (quality_by_id.get(doc_id), text) for doc_id, text in read_rows(sample_dir)
    ]
    a, b, c, d = [
        text for label, text in labeled_texts if label == 1 and 3000 < len(text) < 5000
    ][:4]
    low_quality_text = next(
        text for label, text in labeled_texts if label == 0 and len(text) > 1000
    )
    passage = " ".join(c.split()[20:90])
    rows = [
        (1, a),
        (1, a),
        (2, b),
        (3, c),
        (4, low_quality_text),
        (5, a),
        (6, f"{b} more"),
        (7, f"{d} {passage}"),
    ]
    docs_df, ids_per_stage = (
        make_documents_df(spark, [*rows, (None, b), (8, None), (9, "")]),
        [],
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes, docs_df = docs_df.dtypes, materialize(
            stage(spark, docs_df, sample_dir)
        )
        assert docs_df.dtypes == input_dtypes
        ids_per_stage.append(
            [
                doc_id
                for (doc_id,) in collect_sorted(docs_df.filter("text != ''"), "doc_id")
            ]
        )
    assert ids_per_stage == [
        [None, 1, 1, 2, 3, 5, 6, 7],
        [1, 2, 3, 6, 7],
        [1, 2, 3, 7],
        [1, 2, 3, 7],
    ]
    assert collect_sorted(docs_df.filter("text != ''"), "doc_id", "text") == [
        (1, a),
        (2, b),
        (3, c),
        (7, d),
    ]

    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, sample_dir)
    assert collect_sorted(packed_df.filter("piece = 0"), "doc_id") == collect_sorted(
        docs_df, "doc_id"
    )


def test_pipeline_handles_empty_input(spark, sample_dir, tmp_path):
    shutil.copy(f"{sample_dir}/labels.parquet", tmp_path)
    assert corpus_pipeline.run(spark, write_documents(tmp_path, [])).isEmpty()


def test_cli_exposes_all_operators():
    assert len(find_jobs([llm])) == 10
    args = build_parser([llm]).parse_args(["near_dedup", "corpus", "threshold=0.9"])
    assert args.settings == [("threshold", 0.9)]
