"""The whole corpus pipeline on real tables and on empty ones."""

import os

import numpy as np

import corpus_pipeline
from freshet.llm.tokenizers import rank_encoder
from freshet.sources.tables import read_table


def test_pipeline_packs_whole_texts_without_copies(spark, sf_small):
    texts = {r.doc_id: r.text or "" for r in read_table(spark, sf_small, "documents").select("doc_id", "text").collect()}
    ids = {}
    for piece in corpus_pipeline.run(spark, sf_small).orderBy("doc_id", "start").collect():
        ids.setdefault(piece.doc_id, []).extend(np.frombuffer(piece.ids, "<u4").tolist())
    encode = rank_encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    assert ids == {i: [*encode(texts[i]), 0] for i in ids}
    bare = ["".join(texts[i].split()) for i in ids]
    assert len(set(bare)) == len(bare) and 0.5 * len(set(texts.values())) < len(bare) < len(texts)


def test_pipeline_on_empty_tables(spark, sf_small, tmp_path):
    for name in ("documents", "labels"):
        read_table(spark, sf_small, name).limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
