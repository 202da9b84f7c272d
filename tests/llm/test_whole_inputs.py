"""Inputs that are legal but rare: odd numbers, added tokens, other id types and clashing columns."""

import gc
import os
from pathlib import Path

import numpy as np
import pandas as pd
from tokenizers import Tokenizer

from capsight.llm import exact_dedup, language_id, near_dedup, packing, personal_data, sharding
from capsight.llm.jobs import added_tokens
from capsight.llm.tokens import encoder

from .conftest import words

FOLDER = Path(os.environ["TOKENIZER_DIR"])


def test_an_address_with_a_long_run_of_zeros():
    text = "x " + "0" * 5000 + "7.1.2.3 and 1.2.3.256"
    assert personal_data.base_spans(text) == [("ip", 2, 2 + 5000 + 7)]


def test_words_near_an_identifier_may_be_long_and_far_away():
    before, after = ["Wordone" + "x" * 90] + ["a" * 60] * 7, ["b" * 70 + c for c in "cdefghijk"]
    text = " ".join(["lost", *before]) + " " * 500 + "me@host.org" + " " * 700 + " ".join(after)
    near = personal_data._near(text, personal_data.base_spans(text)[0])
    assert near == {w.lower() for w in before + after[:8]}


def test_added_tokens_have_their_own_ids(corpus):
    ranks = (FOLDER / "byte_bpe_50k.tiktoken").read_bytes()
    known = Tokenizer.from_file(str(FOLDER / "byte_bpe_50k.json"))
    added = added_tokens("byte_bpe_50k.json")
    encode = encoder(ranks, added)
    for text in ("a<|endoftext|> b", "<|endoftext|><|endoftext|>", "x  <|endoftext|>  y\n", "<|endoftext|", ""):
        assert np.frombuffer(encode(text), "<u4").tolist() == known.encode(text, add_special_tokens=False).ids
    got = packing.pack(corpus([(1, "a<|endoftext|> b")]), ranks, added).collect()
    assert [(r.length, r.doc_tokens) for r in got] == [(4, 4)]


def test_copies_that_fit_in_a_shard_stay_together(corpus):
    rows = [(i, words(i, 20)) for i in range(400)]
    size = sum(len(t) + 8 for _, t in rows)
    copy = "copy " * 20
    rows += [(1000 + i, copy) for i in range(int(0.08 * size / (len(copy) + 8)))]
    got = sharding.shard_documents(corpus(rows), shards=6, slots=512).collect()
    assert len({r.shard for r in got if r.doc_id >= 1000}) == 1


def test_near_duplicates_of_integer_ids(corpus):
    text = words(1, 60).split()
    rows = [(i, " ".join(text[:i] + ["other"] + text[i + 1:])) for i in (0, 1, 2)] + [(9, words(2, 60))]
    docs = corpus(rows)
    for kind in ("int", "long"):
        got = near_dedup.near_duplicates(docs.withColumn("doc_id", docs["doc_id"].cast(kind))).collect()
        assert {r.doc_id: r.component_id for r in got} == {0: 0, 1: 0, 2: 0, 9: 9}


def test_duplicates_go_whatever_the_other_columns_are_called(spark):
    names = ["doc_id", "text", "_id", "_sha", "row", "sha", "text_sha256", "rows", "kept"]
    rows = [(1, "a"), (2, "a"), (2, "a"), (3, "b"), (None, None)]
    docs = spark.createDataFrame([(*r, *range(7)) for r in rows], "doc_id long, text string, " + ", ".join(
        f"{n} long" for n in names[2:]))
    got = exact_dedup.drop_duplicates(docs)
    assert got.columns == names and sorted(str(r.doc_id) for r in got.collect()) == ["2", "3", "None"]


def test_nothing_a_task_remembers_outlives_it():
    ranks = (FOLDER / "byte_bpe_multi_50k.tiktoken").read_bytes()
    model = np.ones((len(language_id.Pieces(ranks).scale), 2))
    frame = pd.DataFrame({"doc_id": [1], "text": ["some words"]})
    assert len(list(language_id._score(ranks, ["a", "b"], model)([frame]))) == 1
    encoder(ranks)("some words")
    gc.collect()
    left = [o for o in gc.get_objects() if isinstance(o, language_id.Pieces) or (isinstance(o, dict) and len(o) > 40_000
                                                                               and all(isinstance(k, bytes) for k in o))]
    assert left == []
