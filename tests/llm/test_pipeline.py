"""Test the corpus pipeline with injected test documents and edge-case tables."""

import hashlib

from pyspark.sql.functions import lit

import corpus_pipeline
from kinetrace.llm.queries import table
from kinetrace.sources.storage import materialize
from tests.llm.corpus import (
    CLASHING_NAMES,
    collect_by_id,
    documents,
    make_near_duplicate,
    prose,
    write_data_folder,
)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    # The toxic words are made up for this test.
    labelled_texts = [
        f"{prose(n, 60)} {'grumk snörfle grumk' * (n % 3 == 0)}" for n in range(150)
    ]
    passage = f"[{prose(900, 100)}]"
    item = prose(901, 12)
    first = prose(905, 80)
    second = prose(906, 80)
    injected_texts = {
        200: f"{prose(902, 50)} snörfle grumk snörfle",
        201: labelled_texts[1],
        202: make_near_duplicate(labelled_texts[2], 1, 1),
        203: f"{first}{passage}",
        204: f"{passage}{second}",
        205: passage,
        206: f"{prose(903, 30)} {item}",
        207: None,
        208: "",
        209: prose(904, 50_000),
    }
    texts = [*labelled_texts, *injected_texts.values(), injected_texts[209], "no id"]
    ids = [*range(150), *injected_texts, 209, None]
    folder = write_data_folder(
        tmp_path, texts, [item], [int(n % 3 == 0) for n in range(150)], ids
    )
    docs_df = table(spark, folder, "documents").withColumns(
        {name: lit(1) for name in CLASHING_NAMES}
    )

    *filters, (_, tokenize) = corpus_pipeline.PIPELINE_STAGES
    for (name, stage), expected_removed_ids in zip(
        filters, [{*range(0, 150, 3), 200}, {201, 202, None}, {205}, {206}], strict=True
    ):
        filtered_df = materialize(stage(spark, docs_df, folder), name)
        assert filtered_df.dtypes == docs_df.dtypes
        assert {
            row.doc_id
            for row in docs_df.select("doc_id")
            .subtract(filtered_df.select("doc_id"))
            .collect()
        } == expected_removed_ids
        docs_df = filtered_df

    results = collect_by_id(tokenize(spark, docs_df, folder))
    expected_texts = dict(zip(ids, texts)) | {203: first, 204: second}
    assert len(results) == 105 and results[207]["n_tokens"] == 0
    for doc_id, row in results.items():
        assert (
            row["decoded_sha256"]
            == hashlib.sha256((expected_texts[doc_id] or "").encode()).hexdigest()
        )


def test_removes_shared_51_word_passage_but_keeps_shared_sentence(spark, tmp_path):
    passage = f"[{prose(1, 51)}]"
    sentence = prose(2, 20)
    assert len(passage.encode()) < 400
    first = f"{sentence} {prose(3, 80)}"
    second = f"{prose(4, 80)} {sentence}"
    docs_df = documents(spark, [first + passage, passage + second])
    results = collect_by_id(
        corpus_pipeline.cut_repeated_passages(spark, docs_df, str(tmp_path))
    )
    assert [results[n]["text"] for n in range(2)] == [first, second]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_data_folder(tmp_path, [])).collect() == []
