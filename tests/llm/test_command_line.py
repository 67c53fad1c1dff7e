import pyarrow as pa
import pyarrow.parquet as pq

from countywise.llm import __main__ as command_line


def test_writes_output_under_job_name(spark, tmp_path, out_dir, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda master: spark)
    pq.write_table(
        pa.table({"doc_id": [1], "text": ["two words"]}), tmp_path / "documents.parquet"
    )
    command_line.main(
        ["counted_documents", "--input", str(tmp_path), "--output", out_dir]
    )
    assert pq.read_table(f"{out_dir}/counted_documents")["n_tokens"].to_pylist() == [2]
