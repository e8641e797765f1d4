"""Test the pipeline and queries on a synthetic corpus with injected defects and on the test tables."""

import random
import zlib

import pytest
from pyspark.sql.functions import avg, btrim, col, lit, regexp_extract, regexp_replace

import corpus_pipeline
from skyledger.llm import queries
from skyledger.llm.corpus import read_corpus_table
from tests.builders import make_df, values
from tests.llm.samples import create_docs_df, generate_text

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
TOXIC = set(range(0, 300, 10))
SPAM = set(range(1, 300, 10))
COPIES, LEAKING = {300, 301}, {302}
QUERIES = [
    queries.toxicity_scores,
    queries.quality_verdicts,
    queries.stored_token_ids,
    queries.quality_scores,
    queries.near_duplicates,
    queries.token_counts,
    queries.benchmark_leaks,
]


def write_corpus(
    spark, output_dir, documents: list, labels: list, benchmark_items: list
) -> str:
    create_docs_df(spark, documents, "score", "fingerprint").write.parquet(
        f"{output_dir}/documents.parquet"
    )
    make_df(spark, LABELS_SCHEMA, labels).write.parquet(f"{output_dir}/labels.parquet")
    make_df(spark, "item_id bigint, text string", benchmark_items).write.parquet(
        f"{output_dir}/benchmark.parquet"
    )
    return str(output_dir)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    texts = {doc_id: generate_text(rng, 120) for doc_id in range(303)}
    texts |= {
        n: f"{texts[n]} grobnik {generate_text(rng, 5)} snarfle" for n in sorted(TOXIC)
    }
    texts |= {n: texts[n].replace(" ", " $$$ ") for n in SPAM}
    return texts | {300: texts[2], 301: texts[3].replace("\n", " \n")}


@pytest.fixture(scope="module")
def labels():
    return [(n, int(n not in SPAM), int(n in TOXIC)) for n in range(250)]


@pytest.fixture(scope="module")
def corpus_dir(spark, texts, labels, tmp_path_factory):
    documents = [
        *texts.items(),
        (4, texts[4]),
        (400, None),
        (401, ""),
        (None, texts[5]),
    ]
    benchmark_items = [(1, texts[302][100:300]), (2, None)]
    edge_case_labels = [(None, 0, 1), (260, None, None), labels[0]]
    return write_corpus(
        spark,
        tmp_path_factory.mktemp("in"),
        documents,
        labels + edge_case_labels,
        benchmark_items,
    )


def test_each_stage_removes_only_its_target_documents(
    spark, corpus_dir, texts, tmp_path
):
    pieces_df = corpus_pipeline.run(spark, corpus_dir, str(tmp_path))
    columns = read_corpus_table(spark, corpus_dir, "documents").columns
    remaining_ids = set(texts)
    for (stage_name, _), removed_ids in zip(
        corpus_pipeline.STAGES, (TOXIC, SPAM, COPIES, LEAKING)
    ):
        stage_df = spark.read.parquet(str(tmp_path / stage_name))
        remaining_ids -= removed_ids
        assert stage_df.columns == columns and set(values(stage_df, "score")) == {
            "mine"
        }
        assert set(values(stage_df.filter("doc_id < 400"), "doc_id")) == remaining_ids
    assert values(pieces_df.filter("start = 0"), "doc_id") == values(stage_df, "doc_id")
    assert values(stage_df.filter("text <> ''"), "doc_id") == sorted(remaining_ids)


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, [], [], [])
    ).isEmpty()


@pytest.mark.parametrize("query", QUERIES)
def test_query_returns_one_row_per_document(spark, corpus_dir, query):
    docs_df = read_corpus_table(spark, corpus_dir, "documents")
    rows = values(query(spark, corpus_dir))
    assert [row[0] for row in rows] == values(docs_df, "doc_id")
    assert all(None not in row[1:] for row in rows)


@pytest.mark.parametrize(
    ("query", "folds", "fold"),
    [(queries.toxicity_scores, 5, 0), (queries.quality_scores, 4, 2)],
)
def test_held_out_labels_do_not_affect_scores(
    spark, texts, labels, tmp_path, query, folds, fold
):
    held_out_ids = {n for n in texts if zlib.crc32(str(n).encode()) % folds == fold}
    flipped_labels = [
        (n, quality ^ (n in held_out_ids), toxic ^ (n in held_out_ids))
        for n, quality, toxic in labels
    ]
    baseline_df, flipped_df = (
        query(
            spark,
            write_corpus(spark, tmp_path / name, list(texts.items()), label_rows, []),
        )
        for name, label_rows in (("true", labels), ("flipped", flipped_labels))
    )
    assert dict(values(baseline_df, "doc_id", "score")) == pytest.approx(
        dict(values(flipped_df, "doc_id", "score"))
    )
    assert set(values(baseline_df.filter("held_out"), "doc_id")) == held_out_ids


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_held_out_accuracy_on_test_tables(spark, data_dir, query, label):
    predictions_df = query(spark, data_dir).join(
        read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    is_correct = (col("predicted") == col(label)).cast("int")
    assert predictions_df.filter("held_out").agg(avg(is_correct)).first()[0] > 0.94


def test_page_texts_extracts_articles_from_test_tables(spark, data_dir):
    article_html = regexp_extract("html", "(?s)<article>(.*)</article>", 1)
    expected_text = btrim(
        regexp_replace(article_html, r"(\s*<[^>]*>\s*)+", "\n"), lit("\n")
    )
    pages_df = read_corpus_table(spark, data_dir, "pages").filter(
        ~article_html.contains("&")
    )
    extracted_df = queries.page_texts(spark, data_dir).join(pages_df, "page_id")
    assert (
        extracted_df.count() > 200
        and extracted_df.filter(col("text") != expected_text).isEmpty()
    )
