from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.support import EDGE_CASE_TEXTS, generate_text

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "source": pa.string(),
        "plan": pa.int8(),
    }
)


def write_corpus(folder, texts: dict, low_quality_ids: set) -> str:
    docs = [
        {"doc_id": n, "text": text, "source": ["a", "b", None][n % 3]}
        for n, text in texts.items()
    ]
    labels = {
        "doc_id": range(100),
        "quality": [int(n not in low_quality_ids) for n in range(100)],
    }
    pq.write_table(
        pa.Table.from_pylist(docs + docs[:2], DOCUMENT_SCHEMA),
        folder / "documents.parquet",
    )
    pq.write_table(pa.table(labels), folder / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [generate_text(-900, 30)]}),
        folder / "benchmark.parquet",
    )
    return str(folder)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path, out_dir):
    texts, low_quality_ids = {n: generate_text(n, 60) for n in range(150)}, set(
        range(0, 150, 5)
    )
    # Add low-quality texts, a duplicate that differs only in whitespace, and a benchmark quote.
    texts |= {n: texts[n].upper().replace(" ", "!! ") for n in low_quality_ids}
    texts |= {
        200: texts[1] + "\n",
        201: f"{generate_text(201, 30)} {generate_text(-900, 30)}",
    }
    edge_cases = dict(enumerate(EDGE_CASE_TEXTS, start=300))
    result = corpus_pipeline.run(
        spark, write_corpus(tmp_path, texts | edge_cases, low_quality_ids), out_dir
    )

    stages = [pq.read_table(f"{out_dir}/{name}") for name, _ in corpus_pipeline.STAGES]
    assert all(stage.column_names == DOCUMENT_SCHEMA.names for stage in stages[:-1])
    filtered, deduplicated, decontaminated, mixed, _ = (
        Counter(n for n in stage["doc_id"].to_pylist() if n not in edge_cases)
        for stage in stages
    )
    assert set(filtered) == set(texts) - low_quality_ids and filtered[1] == 2
    assert deduplicated == Counter(set(filtered) - {200}) and decontaminated == Counter(
        set(deduplicated) - {201}
    )
    source_counts = Counter(n % 3 for n in mixed.elements())
    assert (
        set(mixed) < set(decontaminated)
        and source_counts[0] < source_counts[1] < source_counts[2]
    )
    training_order = sorted((row.rank, row.doc_id) for row in result.collect())
    assert training_order == list(enumerate(stages[3]["doc_id"].to_pylist()))


def test_no_documents(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, {}, set())).count() == 0
