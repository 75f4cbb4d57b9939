"""End-to-end pipeline tests on a synthetic corpus, and query plan checks for SQL-only operators."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from spendmap.llm import chat, jobs, licenses, winnowing
from spendmap.llm.scratch import Scratch
from spendmap.sources.files import Files
from tests.llm.support import create_df, sort_rows, generate_text, with_clashing_columns

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def run(spark, data_dir, rows):
    documents = create_df(
        spark, [(n, text, None, None, None) for n, text in rows], SCHEMA
    )
    with_clashing_columns(documents, "key", "row").write.parquet(
        f"{data_dir}/documents.parquet"
    )
    return corpus_pipeline.run(spark, str(data_dir))


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_rows = [(n, generate_text(n, 100)) for n in range(30)] + [
        (None, generate_text(30, 5000))
    ]
    passage = generate_text(99, 90)
    rows = [(n, f"Follow us for more\n{text}") for n, text in clean_rows[:12]]
    rows += [
        (12, f"{clean_rows[12][1]}\n{passage}"),
        (13, f"{passage} {clean_rows[13][1]}"),
        *clean_rows[14:],
    ]
    rows += [(40, None), (41, "too short"), (42, "again and " * 50)]
    rows += [
        clean_rows[20],
        (43, clean_rows[20][1]),
        (44, clean_rows[21][1] + " and more"),
    ]

    columns = ["doc_id", "piece", "ids"]
    assert sort_rows(
        run(spark, tmp_path, rows).select(*columns).collect()
    ) == sort_rows(
        jobs.build_packed_pieces(create_df(spark, clean_rows))
        .select(*columns)
        .collect()
    )


def test_pipeline_handles_empty_corpus_and_cleans_up_intermediate_data(spark, tmp_path):
    root = Scratch(spark).root
    initial_count = len(Files(spark, root).glob(f"{root}/*"))
    assert run(spark, tmp_path, []).collect() == []
    assert len(Files(spark, root).glob(f"{root}/*")) == initial_count + 1


def test_pipeline_handles_invalid_utf8(spark, tmp_path):
    # Simulate corruption with an invalid UTF-8 start byte.
    text = F.concat(F.lit(generate_text(1, 100).encode()), F.lit(b" \xff")).cast(
        "string"
    )
    documents = (
        spark.range(1).toDF("doc_id").withColumns({"text": text, "source": F.lit("")})
    )
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 1
    assert jobs.token_round_trip(spark, str(tmp_path)).first().n_tokens > 100


@pytest.mark.parametrize("operator", ["chat", "licenses", "winnowing"])
def test_sql_operator_plans_have_no_python_udfs(spark, sample_dir, operator):
    documents = jobs.read_table(spark, sample_dir, "documents")
    result = {
        "chat": lambda: chat.format_windows(
            jobs.read_table(spark, sample_dir, "conversations")
        ),
        "licenses": lambda: documents.select(licenses.scan_licenses("text")),
        "winnowing": lambda: documents.select(winnowing.winnow(F.col("text"))),
    }[operator]()
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
    assert operator == "chat" or "Exchange" not in plan
