from __future__ import annotations

from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tagwarden import DataFolder
from tagwarden.sources.scratch import materialize, get_checkpoint_dir
from tests.llm.support import documents, generate_text, with_clashing_columns
from tests.llm.test_packing import packed_lengths, tokenizer_file


def test_each_stage_transforms_previous_stage_output(spark, small_tables):
    source_df = DataFolder(spark, str(small_tables)).read("documents")
    # The toxic text and the email address are synthetic test data.
    toxic_text = "you stupid idiot, you worthless moron " * 3
    email = "someone.7@mail.example.com"
    long_text = generate_text(1, 20_000)
    injected_rows = [
        (1001, toxic_text),
        (1002, long_text),
        (1003, long_text + " more"),
        (1004, f"write to {email}"),
        (1005, None),
        (1006, ""),
    ]
    injected_rows += [(1007, "twice over"), (1007, "twice over"), (None, "no key")]
    docs_df = with_clashing_columns(
        source_df.unionByName(
            documents(spark, [(*row, None) for row in injected_rows])
        ),
        "epoch",
        "surrogates",
    )

    input_columns, outputs = docs_df.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, str(small_tables)))
        outputs[name] = docs_df.collect()
        assert name == "packing" or docs_df.columns == input_columns

    def get_injected_ids(stage_name: str) -> list[int]:
        return sorted(
            row.doc_id for row in outputs[stage_name] if (row.doc_id or 0) > 1000
        )

    assert get_injected_ids("toxicity") == [1002, 1003, 1004, 1005, 1006, 1007, 1007]
    assert (
        get_injected_ids("near_duplicates")
        == get_injected_ids("personal_data")
        == [1002, 1004, 1005, 1006, 1007]
    )
    assert not any(email in (row.text or "") for row in outputs["personal_data"])
    assert all(
        row.n_chars == len(row.text) and row.epoch == "mine"
        for row in outputs["mixing"]
    )
    word_counts = {
        name: sum(len((row.text or "").split()) for row in outputs[name])
        for name in ("personal_data", "mixing")
    }
    assert abs(word_counts["mixing"] - 1.5 * word_counts["personal_data"]) < 11

    tokenizer = Tokenizer.from_file(str(tokenizer_file()))
    expected = [
        token_id
        for row in outputs["mixing"]
        for token_id in (*tokenizer.encode(row.text).ids, 0)
    ]
    assert sorted(
        np.frombuffer(b"".join(chunk.ids for chunk in outputs["packing"]), "<u4")
    ) == sorted(expected)
    assert max(packed_lengths(outputs["packing"])) == 1024


def test_run_on_empty_input_returns_no_rows_and_keeps_only_final_checkpoint(
    spark, small_tables, tmp_path
):
    for name in ("documents", "labels"):
        DataFolder(spark, str(small_tables)).read(name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    existing_checkpoints = set(Path(get_checkpoint_dir(spark)).iterdir())
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
    assert (
        len(set(Path(get_checkpoint_dir(spark)).iterdir()) - existing_checkpoints) == 1
    )
