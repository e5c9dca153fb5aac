"""Test the pipeline end to end. The documents and the insult used as a toxicity marker are synthetic."""

from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import create_df, prose
from tests.support import as_tuples
from wagelens.llm import queries
from wagelens.llm.corpus import resolve_tokenizer_path
from wagelens.session import materialize

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_corpus(spark, folder, rows, labels):
    create_df(spark, [(*row, None, None, None) for row in rows], SCHEMA).write.parquet(
        str(folder / "documents.parquet")
    )
    create_df(spark, labels, "doc_id long, toxic int").write.parquet(
        str(folder / "labels.parquet")
    )
    return str(folder)


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    long_text = prose(-1, 30_000) + " end"
    clean = [(i, prose(i, 60)) for i in range(2, 200)] + [
        (300, long_text),
        (301, None),
        (None, "no id"),
    ]
    toxic = [(400 + i, f"{prose(400 + i, 60)} numbskull") for i in range(40)]
    duplicates = [(500, long_text.replace(" ", "\n\n")), (501, ""), clean[0]]
    near_duplicates = [
        (600, long_text + " more"),
        (601, " "),
        (602, clean[1][1].replace("k", "K")),
    ]
    labels = [(doc_id, 0) for doc_id, _ in clean[:150]] + [
        (doc_id, 1) for doc_id, _ in toxic[:30]
    ]
    folder = write_corpus(
        spark, tmp_path, clean + toxic + duplicates + near_duplicates, labels
    )

    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    for (_, stage), expected in zip(
        corpus_pipeline.STAGES,
        [clean + duplicates + near_duplicates, clean + near_duplicates, clean],
    ):
        input_df = docs_df
        docs_df = materialize(stage(spark, docs_df, folder))
        assert docs_df.dtypes == input_df.dtypes
        assert sorted(map(repr, as_tuples(docs_df.select("doc_id", "text")))) == sorted(
            map(repr, expected)
        )
    pieces_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, folder)
    assert set(as_tuples(pieces_df.select("doc_id"))) == {row[:1] for row in clean}


def test_batches_share_model_and_index_and_pieces_reconstruct_retained_documents(
    spark, tmp_path
):
    first_batch = [(i, prose(i, 2_000 if i == 0 else 40)) for i in range(100)]
    toxic = [(100 + i, f"{prose(i, 40)} numbskull") for i in range(30)]
    second_batch = [
        (200, prose(200, 3_000)),
        (201, first_batch[0][1]),
        (202, "numbskull again"),
    ]
    labels = [(doc_id, int(doc_id >= 100)) for doc_id, _ in first_batch + toxic]
    folders = write_corpus(
        spark, tmp_path / "a", first_batch + toxic, labels
    ), write_corpus(spark, tmp_path / "b", second_batch, [])
    model_path = str(tmp_path / "model")
    index_path = str(tmp_path / "index")
    queries.toxicity_model(spark, folders[0]).save(spark, model_path)

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.PACKING_TOKENIZER))
    for folder, expected_docs in zip(folders, [first_batch, second_batch[:1]]):
        ids_by_doc = defaultdict(list)
        sequence_lengths = defaultdict(int)
        pieces = corpus_pipeline.run(spark, folder, model_path, index_path).collect()
        for piece in sorted(pieces, key=lambda piece: piece.start):
            ids_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
        assert ids_by_doc == {
            doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
            for doc_id, text in expected_docs
        }
        for piece in sorted(pieces, key=lambda piece: piece.offset):
            assert (
                piece.offset
                == sequence_lengths[piece.sequence_id]
                <= 2_048 - piece.length
            )
            sequence_lengths[piece.sequence_id] += piece.length


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).isEmpty()
