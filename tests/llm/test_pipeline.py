from collections import Counter

import corpus_pipeline
from tests.llm.corpus import (
    document,
    make_documents_df,
    has_extras,
    make_edge_case_documents,
    generate_prose,
    words_of,
)
from tests.support import fail_first_attempt, tuples
from tillroll.llm.lineage import materialise

FOOTER = generate_prose("footer", 9)


def make_corpus():
    """Return clean documents with a shared footer, an exact duplicate, a near duplicate and a low-quality document."""
    clean_docs = [
        document(n, f"{generate_prose(n, 200)}\n{FOOTER} {n}", source=f"s{n % 3}")
        for n in range(30)
    ]
    near_duplicate = document(31, f"Three new words {generate_prose(1, 200)}")
    return [
        *clean_docs,
        clean_docs[0] | {"doc_id": 30},
        near_duplicate,
        document(32, "!! ".join(words_of(generate_prose(32, 90).upper()))),
    ]


def test_each_stage_transforms_corpus_with_edge_cases(spark):
    docs = make_documents_df(spark, make_corpus() + make_edge_case_documents(5000))
    results = []
    for _, stage in corpus_pipeline.STAGES:
        input_df = docs
        docs = materialise(stage(spark, docs, ""))
        assert docs.dtypes == input_df.dtypes or stage is corpus_pipeline.pack_sequences
        results.append(docs.collect())
    filtered_ids, line_deduped_ids, doc_deduped_ids, mixed_ids, _ = (
        Counter(row.doc_id for row in rows) for rows in results
    )

    assert (
        not {32, 9001, 9002, 9003, 9004, 9005} & set(filtered_ids)
        and filtered_ids.total() == 42
    )
    assert filtered_ids - line_deduped_ids == {30: 1}
    assert [row.doc_id for row in results[1] if FOOTER in row.text] == [0]
    assert all(row.n_chars == len(row.text) for row in results[1])
    assert line_deduped_ids - doc_deduped_ids == {31: 1, 9008: 2}
    assert (
        set(mixed_ids) <= set(doc_deduped_ids)
        and mixed_ids[0] == 2
        and 1 in mixed_ids.values()
    )
    words_before, words_after = (
        sum(len(words_of(row.text)) for row in rows) for rows in results[2:4]
    )
    assert words_before < words_after <= 1.5 * words_before
    assert all(map(has_extras, results[3]))
    assert Counter(row.doc_id for row in results[4] if row.piece == 0) == mixed_ids


def test_drops_entire_duplicate_document_including_short_lines(spark):
    text = f"{generate_prose(1, 80)}\nSummary.\n\n{generate_prose(2, 80)}\nThe end."
    docs = make_documents_df(spark, [document(0, text), document(1, text)])
    assert tuples(
        corpus_pipeline.remove_repeated_lines(spark, docs, ""), "doc_id", "text"
    ) == {(0, text): 1}


def test_line_dedup_preserves_unchanged_and_empty_texts_across_task_retries(spark):
    docs = make_documents_df(spark, make_edge_case_documents(100))
    deduped_df = corpus_pipeline.remove_repeated_lines(
        spark, fail_first_attempt(docs.drop("has.dot")), ""
    )
    assert tuples(deduped_df, "doc_id", "text", "n_chars") == tuples(
        docs, "doc_id", "text", "n_chars"
    )


def test_handles_empty_input(spark, folder_of):
    result_df = corpus_pipeline.run(spark, folder_of([]))
    assert (
        result_df.columns
        == ["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"]
        and result_df.isEmpty()
    )
