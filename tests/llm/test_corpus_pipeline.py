import random

import numpy as np
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from corpus_pipeline import STAGES, run
from shopwarden.llm.corpus import read_corpus
from shopwarden.llm.storage import stored
from shopwarden.llm.tokenizing import get_tokenizer_path
from tests.llm.corpora import CONFLICTING_COLUMNS, generate_words, write_corpus


def test_each_stage_applies_expected_changes_and_preserves_clean_documents(
    spark, tmp_path
):
    rng = random.Random(9)
    clean_texts = [" ".join(generate_words(rng, 200)) for _ in range(34)]
    texts = dict(
        enumerate(
            clean_texts[:30] + [" | ".join(generate_words(rng, 80)) for _ in range(30)]
        )
    )
    # The token below is a fake credential.
    texts |= {
        60: "too short",
        61: f"{clean_texts[30]}\nFollow us for more!",
        62: f"Follow us for more?\n{clean_texts[31]}",
        63: clean_texts[0],
        64: f"{clean_texts[1]} with a new ending",
        65: f"{clean_texts[32]} token=k3Jd9sLq0Zx7Wm2V ends",
    }
    rows = [(doc_id, text, "xx", "web", len(text)) for doc_id, text in texts.items()]
    corpus_dir = write_corpus(
        tmp_path, rows, [(doc_id, int(doc_id < 30), 0) for doc_id in range(5, 55)]
    )
    extra_columns = {
        name: lit(name)
        for name in [*CONFLICTING_COLUMNS, "kept", "n_removed", "secrets"]
    }
    docs = read_corpus(spark, corpus_dir).withColumns(extra_columns)

    expected_changes = [
        dict.fromkeys(range(30, 61)),
        {62: clean_texts[31], 63: None},
        {64: None},
        {65: f"{clean_texts[32]} [REDACTED] ends"},
    ]
    for (_, stage), stage_changes in zip(STAGES, expected_changes):
        texts = {
            doc_id: text for doc_id, text in (texts | stage_changes).items() if text
        }
        result = stored(stage(spark, docs, corpus_dir)).rows
        assert result.dtypes == docs.dtypes
        expected = [
            (doc_id, text, "xx", "web", len(text), *extra_columns)
            for doc_id, text in texts.items()
        ]
        assert sorted(result.collect()) == expected
        docs = result

    decode = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json")).decode
    decoded_texts = {}
    for row in STAGES[-1][1](spark, docs, corpus_dir).collect():
        chunks = np.split(np.frombuffer(row.ids, "<u4"), np.cumsum(row.lengths))
        decoded_texts |= {
            doc_id: decode(token_ids[:-1])
            for doc_id, token_ids in zip(row.doc_ids, chunks)
        }
    assert decoded_texts == texts


def test_full_pipeline_deduplicates_and_packs_documents(spark, corpus, texts):
    sequences = run(spark, corpus).collect()
    assert all(len(row.ids) == 4 * sum(row.lengths) <= 4 * 2048 for row in sequences)
    packed_doc_ids = {doc_id for row in sequences for doc_id in row.doc_ids} - {None}
    assert len(packed_doc_ids) >= len(texts) // 10
    assert len({text for doc_id, text in texts if doc_id in packed_doc_ids}) >= len(
        packed_doc_ids
    )
