import shutil

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, read_rows, write_documents


@pytest.fixture(scope="session")
def corpus_dir(sample_dir, tmp_path_factory) -> str:
    """Write the sample documents and labels, adding edge-case texts and one longer than a chunk."""
    output_dir = tmp_path_factory.mktemp("corpus")
    shutil.copy(f"{sample_dir}/labels.parquet", output_dir)
    extra_texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_text(0, 100_000)]
    return write_documents(
        output_dir,
        [*read_rows(sample_dir), *enumerate(extra_texts, start=-len(extra_texts))],
    )
